"""Fitted models and their serialization to and from parameter table rows."""

from collections import defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.sql import Column

from patronlens.errors import MissingModelError

FEATURES = ("z_recency", "z_frequency", "z_monetary")
SEGMENT_MODELS = ("scaler", "kmeans")
REQUIRED_MODELS = (*SEGMENT_MODELS, "bgnbd")
ALL_MODELS = (*REQUIRED_MODELS, "gamma_gamma")

# A scalar, or a Column when each row holds the parameters of its group's model.
Coefficient = float | Column

# Cluster ID -> centroid in the scaled feature space.
Centroids = Mapping[int, tuple[float, float, float]]


class Scaler(NamedTuple):
    """Mean and scale of recency in days, ln(1 + orders) and ln(1 + spend)."""

    mean: tuple[Coefficient, Coefficient, Coefficient]
    scale: tuple[Coefficient, Coefficient, Coefficient]


class PurchaseModel(NamedTuple):
    """BG/NBD: daily purchase rates are Gamma(r, alpha); dropout probabilities per purchase are Beta(a, b)."""

    r: Coefficient
    alpha: Coefficient
    a: Coefficient
    b: Coefficient


class SpendModel(NamedTuple):
    """Gamma-Gamma: a purchase's value is Gamma(p, rate), and customers' rates are Gamma(q, v)."""

    p: Coefficient
    q: Coefficient
    v: Coefficient


LIFETIME_MODELS = {"bgnbd": PurchaseModel, "gamma_gamma": SpendModel}


@dataclass(frozen=True)
class Models:
    """The models from one training run; a model that was not fitted is None."""

    scaler: Scaler | None = None
    kmeans: Centroids | None = None
    bgnbd: PurchaseModel | None = None
    gamma_gamma: SpendModel | None = None

    @property
    def missing(self) -> list[str]:
        return [name for name in ALL_MODELS if getattr(self, name) is None]

    @property
    def can_value(self) -> bool:
        """Whether both models needed for customer lifetime value are fitted."""
        return self.bgnbd is not None and self.gamma_gamma is not None

    def require(self, *names: str) -> Self:
        missing_names = [name for name in names if name in self.missing]
        if missing_names:
            raise MissingModelError(
                f"The saved models lack {' and '.join(missing_names)}; run the training first."
            )
        return self

    def to_rows(self) -> list[dict]:
        """Serialize the models to one (model, param, idx, value) row per coefficient."""
        records = []
        if self.scaler:
            for param, values in self.scaler._asdict().items():
                records += [
                    ("scaler", param, idx, value) for idx, value in enumerate(values)
                ]
        for cluster, centroid in (self.kmeans or {}).items():
            records += [
                ("kmeans", param, cluster, value)
                for param, value in zip(FEATURES, centroid)
            ]
        for name in LIFETIME_MODELS:
            if model := getattr(self, name):
                records += [
                    (name, param, 0, value) for param, value in model._asdict().items()
                ]
        return [
            dict(zip(("model", "param", "idx", "value"), record)) for record in records
        ]

    @classmethod
    def from_rows(cls, rows: Iterable[Mapping]) -> Self:
        """Deserialize the output of `to_rows`, ignoring rows for unknown models."""
        params_by_model = defaultdict(dict)
        for row in rows:
            params_by_model[row["model"]][row["param"], row["idx"]] = row["value"]
        models = {}
        if values := params_by_model["scaler"]:
            models["scaler"] = Scaler(
                *(tuple(values[p, i] for i in range(3)) for p in Scaler._fields)
            )
        if values := params_by_model["kmeans"]:
            clusters = sorted({idx for _, idx in values})
            models["kmeans"] = {
                idx: tuple(values[p, idx] for p in FEATURES) for idx in clusters
            }
        for name, model_cls in LIFETIME_MODELS.items():
            if values := params_by_model[name]:
                models[name] = model_cls(*(values[p, 0] for p in model_cls._fields))
        return cls(**models)
