"""Persisted encoders and models that one job fits and later jobs apply without refitting.

``MODEL_TYPES`` registers them by name. Fitting never overwrites an existing artifact, and applying fails if the
folder has no complete artifact.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from kinreach.models import challengers, segments, spark_ml, wide
from kinreach.models.encoding import profiles
from kinreach.operators.activity import USER_KEYS
from kinreach.operators.bounded import cross_join_campaigns, materialize_lookup
from kinreach.operators.features import MODEL_FEATURES, user_features
from kinreach.operators.user_agents import FamilyRules, build_family_dictionary
from kinreach.plans import artifacts
from kinreach.sources.archive import Archive
from kinreach.sources.bids import web_bids
from kinreach.sources.lines import parse_id_pairs
from kinreach.storage.folders import Folder
from kinreach.storage.scratch import materialize


@dataclass(frozen=True)
class ModelInputs:
    """Model inputs read from an archive. ``days`` optionally filters bids and ID maps by a date or date prefix."""

    archive: Archive
    days: str | None = None

    def bid_log(self) -> DataFrame:
        return self.archive.bid_log(self.days)

    def rules(self) -> FamilyRules:
        return FamilyRules(self.archive.ua_rules())

    def users(self) -> DataFrame:
        return materialize(
            user_features(
                self.bid_log(), parse_id_pairs(self.archive.idmap_lines(self.days))
            )
        )

    def wide_cases(self) -> DataFrame:
        return wide.wide_cases(
            web_bids(self.bid_log()),
            parse_id_pairs(self.archive.idmap_lines(self.days)),
            self.rules(),
        )


class ModelType(NamedTuple):
    fit: Callable[[ModelInputs, Folder], None]
    apply: Callable[[ModelInputs, Folder], DataFrame]


def _fit_ua_encoder(inputs: ModelInputs, folder: Folder) -> None:
    artifacts.save(build_family_dictionary(inputs.bid_log(), inputs.rules()), folder)


def _apply_ua_encoder(inputs: ModelInputs, folder: Folder) -> DataFrame:
    return artifacts.encode_daily_user_agents(inputs.bid_log(), inputs.rules(), folder)


def _fit_spark_ml(inputs: ModelInputs, folder: Folder) -> None:
    spark_ml.archive(inputs.archive.training_rows(inputs.days), folder)


def _apply_spark_ml(inputs: ModelInputs, folder: Folder) -> DataFrame:
    return spark_ml.score(inputs.users(), folder).select("cid", *USER_KEYS, "p0")


def _fit_wide(inputs: ModelInputs, folder: Folder) -> None:
    artifacts.save(
        wide.fit(
            inputs.wide_cases(), inputs.archive.conversions(), inputs.archive.cids()
        ),
        folder,
        "cid",
    )


def _apply_wide(inputs: ModelInputs, folder: Folder) -> DataFrame:
    return wide.score(inputs.wide_cases(), artifacts.load(folder))


def _fit_logistic(inputs: ModelInputs, folder: Folder) -> None:
    artifacts.save(
        challengers.train_logistic(inputs.archive.training_rows(inputs.days)),
        folder,
        "cid",
    )


def _apply_logistic(inputs: ModelInputs, folder: Folder) -> DataFrame:
    return challengers.score_logistic(inputs.users(), artifacts.load(folder)).select(
        "cid", *USER_KEYS, "p1"
    )


def _fit_forests(inputs: ModelInputs, folder: Folder) -> None:
    challengers.train_forests(
        materialize(profiles(inputs.archive.training_rows(inputs.days))), folder
    )


def _apply_forests(inputs: ModelInputs, folder: Folder) -> DataFrame:
    cids = challengers.list_forest_campaigns(folder)
    users = inputs.users()
    campaign_profiles = cross_join_campaigns(
        materialize_lookup(users.select(*MODEL_FEATURES).distinct()), cids
    )
    return users.join(
        challengers.predict_forest_probabilities(campaign_profiles, folder),
        list(MODEL_FEATURES),
    ).select("cid", *USER_KEYS, "p1")


def _fit_segments(inputs: ModelInputs, folder: Folder) -> None:
    artifacts.save(
        segments.segment_means(segments.with_segments(inputs.users())), folder
    )


def _apply_segments(inputs: ModelInputs, folder: Folder) -> DataFrame:
    return segments.with_nearest_segment(inputs.users(), artifacts.load(folder)).select(
        *USER_KEYS, "segment"
    )


MODEL_TYPES = {
    "agents": ModelType(_fit_ua_encoder, _apply_ua_encoder),
    "spark-ml": ModelType(_fit_spark_ml, _apply_spark_ml),
    "wide": ModelType(_fit_wide, _apply_wide),
    "logistic": ModelType(_fit_logistic, _apply_logistic),
    "forests": ModelType(_fit_forests, _apply_forests),
    "segments": ModelType(_fit_segments, _apply_segments),
}
