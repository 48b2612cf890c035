"""The end-to-end research pipeline, from raw archives to models, as one resumable job."""

import logging
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wickline.models.boosting import DEFAULT_PARAMS
from wickline.models.trees import BoostingParams
from wickline.operators.labels import DEFAULT_RULE, BarrierRule
from wickline.plans.datasets import build_features, build_labels
from wickline.plans.ingest import ingest_archives
from wickline.plans.training import train_walk_forward
from wickline.sources.inputs import read_input
from wickline.sources.location import Location, require_disjoint_paths
from wickline.sources.snapshots import SnapshotStore
from wickline.sources.table import Table

log = logging.getLogger(__name__)


class ResearchPipeline:
    """Builds ``candles``, ``features``, ``labels`` and ``models`` under one folder.

    Once its output is complete, a stage writes a completion marker that records its settings and the run ID
    of the upstream stage. The stage is skipped only if that marker still matches. Partial output is therefore
    always rebuilt before it is read, and new archives or settings rerun only the affected stages.
    """

    def __init__(
        self,
        spark: SparkSession,
        archives_path: str,
        folder: str,
        rule: BarrierRule = DEFAULT_RULE,
        params: BoostingParams = DEFAULT_PARAMS,
    ) -> None:
        self._spark = spark
        self._archives_path = archives_path
        self._rule = rule
        self._params = params
        self._receipts = Location(spark, f"{folder}/_stages")
        self.candles_path = f"{folder}/candles"
        self.features_path = f"{folder}/features"
        self.labels_path = f"{folder}/labels"
        self.models_path = f"{folder}/models"
        require_disjoint_paths(spark, archives_path, self.candles_path)

    def labels(self) -> DataFrame:
        """Run any pending ingest, feature and labelling stages, and return the labelled dataset."""
        self._run_to_labels()
        return Table(self._spark, self.labels_path).read()

    def scores(self) -> DataFrame:
        """Run all pending stages, and return the fold accuracies."""
        spark = self._spark
        self._stage(
            "models",
            [self._run_to_labels(), repr(self._params)],
            lambda: train_walk_forward(
                spark, self.labels_path, self.models_path, params=self._params
            ),
        )
        return SnapshotStore(spark, self.models_path).read("scores")

    def _run_to_labels(self) -> str:
        spark = self._spark
        source = Location(self._spark, self._archives_path)
        archives_df = read_input(spark, source.path, "archives")
        ingest_run_id = self._stage(
            "candles",
            [source.path, *source.signature()],
            lambda: ingest_archives(archives_df, Table(spark, self.candles_path)),
        )
        features_run_id = self._stage(
            "features",
            [ingest_run_id],
            lambda: build_features(spark, self.candles_path, self.features_path),
        )
        return self._stage(
            "labels",
            [features_run_id, repr(self._rule)],
            lambda: build_labels(
                spark, self.features_path, self.labels_path, self._rule
            ),
        )

    def _stage(self, name: str, inputs: list, run_stage: Callable[[], object]) -> str:
        """Run a stage unless it is up to date for these inputs. Returns the ID of the run that produced its output."""
        marker_file = self._receipts / f"{name}.json"
        last_run = marker_file.read_json()
        if last_run and last_run["inputs"] == inputs:
            log.info("Stage %s is up to date", name)
            return last_run["run"]
        marker_file.write_json(None)
        run_stage()
        run_id = uuid.uuid4().hex
        marker_file.write_json({"inputs": inputs, "run": run_id})
        log.info("Stage %s finished", name)
        return run_id
