"""Feature engineering queries that encode categorical columns as numeric classifier inputs.

Category indices are zero-based and ordered by descending frequency, with ties broken by ascending code point.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bandwright.cars import CSV_COLUMNS, FEATURE_COLUMNS, PRICE_TASK, DEFAULT_NUM_FOLDS
from bandwright.functions.dates import in_period, month_start
from bandwright.functions.sampling import assign_training_fold
from bandwright.jobs.vocabulary_history import VocabularyHistory
from bandwright.operators.counting import count_profiles
from bandwright.operators.requests import deduplicate_requests
from bandwright.operators.vocabulary import Vocabulary, code_column
from bandwright.plans.inputs import Inputs
from bandwright.sources.folders import new_scratch_path

_CODES = [code_column(name) for name in FEATURE_COLUMNS]


def index_vocab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vocabulary of each categorical column across all cars, with counts and indices."""
    return _fit_vocabulary(
        Inputs(spark, data_dir).cars, CSV_COLUMNS
    ).table.withColumnRenamed("n_rows", "n_cars")


def index_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five indexed features for each usable car."""
    cars = Inputs(spark, data_dir).usable_cars
    return _fit_vocabulary(cars, FEATURE_COLUMNS).encode(cars).select("car_id", *_CODES)


def index_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labelled car's label index and the string decoded from that index."""
    cars = Inputs(spark, data_dir).cars.filter("buying IS NOT NULL")
    vocabulary = Vocabulary(cars, ["buying"])
    encoded_df = vocabulary.encode(cars).select(
        "car_id", F.col(code_column("buying")).alias("label")
    )
    return vocabulary.decode(encoded_df, "buying", code="label", output="decoded_label")


def index_trim_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index each car's trim code, a high-cardinality column whose vocabulary grows with the table."""
    cars = Inputs(spark, data_dir).cars.select("car_id", "trim_code")
    encoded_df = Vocabulary(cars, ["trim_code"]).encode(cars, unknown="null")
    return encoded_df.select(
        *cars.columns, F.col(code_column("trim_code")).cast("long").alias("trim_index")
    )


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each usable car's label index and an array of its unscaled indexed features, in feature order."""
    cars = Inputs(spark, data_dir).usable_cars
    encoded_df = _fit_vocabulary(cars, PRICE_TASK.columns).encode(cars)
    return encoded_df.select(
        "car_id",
        F.col(code_column("buying")).alias("label"),
        F.array(_CODES).alias("vec_features"),
    )


def scaler_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and sample standard deviation of each indexed feature across usable cars."""
    moments_df = _fit_vocabulary(
        Inputs(spark, data_dir).usable_cars, FEATURE_COLUMNS
    ).moments()
    return moments_df.withColumnsRenamed({"column_name": "feature", "n_rows": "n_cars"})


def scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divide each usable car's indexed features by their standard deviations."""
    cars = Inputs(spark, data_dir).usable_cars
    vocabulary = _fit_vocabulary(cars, FEATURE_COLUMNS)
    return vocabulary.scale(vocabulary.encode(cars)).select(
        "car_id", *(f"{name}_scaled" for name in FEATURE_COLUMNS)
    )


def encode_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode requests with the cars' vocabularies. Unknown values get the next unused index and are counted."""
    inputs = Inputs(spark, data_dir)
    vocabulary = _fit_vocabulary(inputs.usable_cars, FEATURE_COLUMNS)
    encoded_df = vocabulary.encode(inputs.requests, unknown="keep")
    unknown_count_sql = " + ".join(
        f"int({code_column(name)} = {vocabulary.size(name)})"
        for name in FEATURE_COLUMNS
    )
    return deduplicate_requests(encoded_df.select("request_id", *_CODES)).withColumn(
        "n_unknown", F.expr(unknown_count_sql)
    )


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the 70/30 train/test split and the training folds deterministically by car ID."""
    fold = assign_training_fold("car_id", DEFAULT_NUM_FOLDS)
    folds_df = Inputs(spark, data_dir).cars.select("car_id", fold.alias("fold"))
    return folds_df.selectExpr(
        "car_id", "if(fold IS NULL, 'test', 'train') AS side", "fold"
    )


def merge_vocab_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly vocabularies and index changes after a backfill and an incremental merge of the last month."""
    cars = Inputs(spark, data_dir).cars
    history = VocabularyHistory(spark, new_scratch_path(spark, "vocabularies"))
    last_month = cars.agg(F.max(month_start("listed_at"))).first()[0]
    history.merge(cars.filter(in_period("listed_at", None, last_month)), "backfill")
    history.merge(
        cars.filter(in_period("listed_at", last_month, None)), str(last_month)
    )
    return history.read()


def _fit_vocabulary(cars: DataFrame, columns: tuple[str, ...]) -> Vocabulary:
    """Fit a vocabulary. The columns have few distinct combinations, so pre-aggregating costs one hash lookup per row."""
    return Vocabulary(count_profiles(cars, *columns), columns)
