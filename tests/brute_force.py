"""Row-by-row reference implementations of encoding, fitting and evaluation, independent of the library's logic."""

import csv
from collections import Counter

import numpy as np

from bandwright.cars import BANDS, CSV_COLUMNS, FEATURE_COLUMNS


def filter_usable(rows, features=FEATURE_COLUMNS, label="buying", classes=BANDS):
    return [
        row
        for row in rows
        if row[label] in classes and all(row[name] for name in features)
    ]


def parse_csv(lines):
    parsed_lines = (next(csv.reader([line["line_text"]]), []) for line in lines)
    return [
        dict(zip(CSV_COLUMNS, [*values, *[None] * len(CSV_COLUMNS)]))
        for values in parsed_lines
    ]


def sort_by_frequency(values):
    counts = Counter(values)
    return sorted(counts, key=lambda value: (-counts[value], value))


def confirmed_requests(requests, outcomes):
    sorted_outcomes = sorted(
        outcomes, key=lambda outcome: (outcome["confirmed_at"], outcome["outcome_id"])
    )
    latest_bands = {
        outcome["request_id"]: outcome["buying"] for outcome in sorted_outcomes
    }
    requests_by_id = {request["request_id"]: request for request in requests}
    return filter_usable(
        request | {"buying": latest_bands.get(key)}
        for key, request in requests_by_id.items()
    )


def softmax(logits):
    exp_logits = np.exp(logits - logits.max(axis=0))
    return exp_logits / exp_logits.sum(axis=0)


def classification_metrics(actual, predicted, metric_label):
    """Compute the thirteen metrics that depend only on the true and predicted labels."""
    actual, predicted = np.asarray(actual), np.asarray(predicted)

    def evaluate(label):
        tp = np.sum((actual == label) & (predicted == label))
        n_actual = np.sum(actual == label)
        n_predicted = np.sum(predicted == label)
        precision = tp / max(n_predicted, 1)
        recall = tp / max(n_actual, 1)
        return {
            "Precision": precision,
            "Recall": recall,
            "TruePositiveRate": recall,
            "FalsePositiveRate": (n_predicted - tp) / max(len(actual) - n_actual, 1),
            "FMeasure": 2 * precision * recall / (precision + recall) if tp else 0.0,
        }

    weighted = Counter()
    for label, count in zip(*np.unique(actual, return_counts=True)):
        weighted.update(
            {
                f"weighted{name}": value * count / len(actual)
                for name, value in evaluate(label).items()
            }
        )
    by_label = {
        f"{name[0].lower()}{name[1:]}ByLabel": value
        for name, value in evaluate(metric_label).items()
    }
    accuracy = np.mean(actual == predicted)
    return (
        {
            "f1": weighted["weightedFMeasure"],
            "accuracy": accuracy,
            "hammingLoss": 1 - accuracy,
        }
        | weighted
        | by_label
    )


class ReferenceFit:
    """Elastic-net multinomial logistic regression, fitted on raw rows by accelerated proximal gradient descent."""

    def __init__(
        self,
        rows,
        penalty=(0.5, 0.001),
        *,
        features=FEATURE_COLUMNS,
        label="buying",
        encode_on=None,
    ):
        encode_on = encode_on or rows
        self.label = label
        self.labels = sort_by_frequency(row[label] for row in rows)
        self.first_label = sort_by_frequency(row[label] for row in encode_on)[0]
        self.scaled = {}
        for name in features:
            codes = {
                value: code
                for code, value in enumerate(
                    sort_by_frequency(row[name] for row in encode_on)
                )
            }
            stddev = (
                np.std([codes[row[name]] for row in encode_on], ddof=1)
                if len(codes) > 1
                else 1
            )
            self.scaled[name] = {value: code / stddev for value, code in codes.items()}
        self.l1 = penalty[1] * penalty[0]
        self.l2 = penalty[1] * (1 - penalty[0])
        self._x, self._y = self._inputs(rows), self._targets(rows)
        self.intercepts, self.weights = self._descend()
        self.objective = self.objective_at(self.intercepts, self.weights)

    def objective_at(self, intercepts, weights):
        true_class_probs = (
            softmax(intercepts[:, None] + weights @ self._x) * self._y
        ).sum(axis=0)
        return (
            -np.log(true_class_probs).mean()
            + self.l1 * np.abs(weights).sum()
            + self.l2 * (weights**2).sum() / 2
        )

    def knows(self, row):
        return all(row[name] in values for name, values in self.scaled.items())

    def probabilities(self, row):
        return dict(zip(self.labels, self._probabilities([row])[:, 0]))

    def accepts(self, row, label, slack=1e-4):
        """Check that `label` has the highest probability within `slack`, or is None if the row has an unseen value."""
        if not self.knows(row):
            return label is None
        probabilities = self.probabilities(row)
        return probabilities.get(label, -1) >= max(probabilities.values()) - slack

    def metrics(self, rows):
        """Compute all fourteen metrics over the scorable rows."""
        rows = [row for row in rows if self.knows(row)]
        probabilities = self._probabilities(rows)
        loss = -np.log(
            np.maximum((probabilities * self._targets(rows)).sum(axis=0), 1e-15)
        ).mean()
        predicted = np.array(self.labels)[probabilities.argmax(axis=0)]
        return classification_metrics(
            [row[self.label] for row in rows], predicted, self.first_label
        ) | {"logLoss": loss}

    def _inputs(self, rows):
        return np.array(
            [
                [values[row[name]] for row in rows]
                for name, values in self.scaled.items()
            ]
        )

    def _targets(self, rows):
        return np.array(
            [[row[self.label] == label for row in rows] for label in self.labels], float
        )

    def _probabilities(self, rows):
        return softmax(self.intercepts[:, None] + self.weights @ self._inputs(rows))

    def _descend(self):
        mean = self._x.mean(axis=1)
        x = np.vstack([np.ones(self._x.shape[1]), self._x - mean[:, None]])
        step_size = 1 / (np.linalg.eigvalsh(x @ x.T / x.shape[1]).max() / 2 + self.l2)
        is_weight = np.arange(len(x)) > 0
        coef = lookahead = np.zeros((len(self.labels), len(x)))
        momentum_steps = 0
        for _ in range(50_000):
            gradient = (softmax(lookahead @ x) - self._y) @ x.T / x.shape[
                1
            ] + self.l2 * is_weight * lookahead
            next_coef = lookahead - step_size * gradient
            next_coef = np.sign(next_coef) * np.maximum(
                np.abs(next_coef) - step_size * self.l1 * is_weight, 0
            )
            if np.abs(next_coef - lookahead).max() < 1e-9:
                return next_coef[:, 0] - next_coef[:, 1:] @ mean, next_coef[:, 1:]
            momentum_steps = (
                0
                if np.sum((lookahead - next_coef) * (next_coef - coef)) > 0
                else momentum_steps + 1
            )
            coef, lookahead = next_coef, next_coef + momentum_steps / (
                momentum_steps + 3
            ) * (next_coef - coef)
        raise AssertionError("the plain fit did not converge")
