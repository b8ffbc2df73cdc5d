from itertools import takewhile

import pytest


@pytest.fixture
def executed_plans(spark):
    """Return a function that concatenates the physical plans of all queries the test has run so far."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def iter_executions():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList()
        return (executions.apply(i) for i in reversed(range(executions.size())))

    baseline_id = next((execution.executionId() for execution in iter_executions()), -1)

    def get_plans():
        new_executions = takewhile(
            lambda execution: execution.executionId() > baseline_id, iter_executions()
        )
        return "\n".join(
            execution.physicalPlanDescription() for execution in new_executions
        )

    return get_plans


@pytest.fixture
def largest_shuffle(spark):
    """Return a function that reports the test's largest per-stage shuffle write so far, in records or bytes."""
    sc = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()

    def get_job_ids():
        sc.listenerBus().waitUntilEmpty()
        return set(
            tracker.getJobIdsForGroup(
                spark.sparkContext.getLocalProperty("spark.jobGroup.id")
            )
        )

    baseline_ids = get_job_ids()

    def get_max_shuffle_write(in_bytes=False):
        last_stages = (
            max(tracker.getJobInfo(job).stageIds, default=None)
            for job in get_job_ids() - baseline_ids
        )
        stages = [
            sc.statusStore().lastStageAttempt(stage_id)
            for stage_id in last_stages
            if stage_id is not None
        ]
        return max(
            stage.shuffleWriteBytes() if in_bytes else stage.shuffleWriteRecords()
            for stage in stages
        )

    return get_max_shuffle_write
