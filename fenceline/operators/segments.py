"""K-means segmentation: clusters are fitted on scaled features and applied to rows in their original units."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame

from fenceline.functions.missing import drop_missing
from fenceline.operators.kmeans import (
    SEED,
    KMeansConfig,
    KMeansModel,
    get_required_features,
    fit_kmeans_models,
)
from fenceline.operators.scaling import Scaler, fit_scaler

_SCALED_SUFFIX = "_on_segment_scale"


@dataclass(frozen=True)
class Segments:
    """A fitted scaler and a k-means model whose centres are in the scaled feature space."""

    scaler: Scaler
    model: KMeansModel

    def assign(
        self, df: DataFrame, cluster: str = "cluster", distance: str | None = None
    ) -> DataFrame:
        """Add each row's nearest cluster and, if ``distance`` names a column, its squared distance in scaled space."""
        model = replace(
            self.model, features=[name + _SCALED_SUFFIX for name in self.model.features]
        )
        output_columns = {
            cluster: model.cluster(),
            **({distance: model.squared_distance()} if distance else {}),
        }
        scaled_df = self.scaler.transform(df, _SCALED_SUFFIX)
        return scaled_df.withColumns(output_columns).drop(
            *(name + _SCALED_SUFFIX for name in self.scaler.ranges)
        )

    def centre(self, cluster: Column, feature: str) -> Column:
        """Return the cluster centre's coordinate for ``feature``, in original units."""
        coordinate = self.model.coordinate(cluster, feature)
        return (
            self.scaler.unscaled(feature, coordinate)
            if self.model.centres
            else coordinate
        )

    def to_json(self) -> dict[str, Any]:
        return asdict(self)

    @classmethod
    def from_json(cls, data: dict[str, Any]) -> "Segments":
        return cls(Scaler(**data["scaler"]), KMeansModel(**data["model"]))


def fit_many_segments(
    df: DataFrame, configs: Sequence[KMeansConfig], seed: int = SEED
) -> dict[KMeansConfig, Segments]:
    """Scale the features and fit one model per config, sharing passes over the data.

    Rows missing a feature required by any of the configs are dropped.
    """
    features = get_required_features(configs)
    complete_df = drop_missing(df, *features)
    scaler = fit_scaler(complete_df, features)
    models = fit_kmeans_models(scaler.transform(complete_df), configs, seed)
    return {config: Segments(scaler, model) for config, model in models.items()}


def fit_segments(
    df: DataFrame, features: Sequence[str], k: int, seed: int = SEED
) -> Segments:
    """Drop rows with missing features, scale the features to [0, 1], and fit k clusters."""
    config = KMeansConfig(tuple(features), k)
    return fit_many_segments(df, [config], seed)[config]
