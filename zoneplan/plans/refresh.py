"""Restartable end-to-end monthly job: features, equations, model, targets and reviews."""

from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame

from zoneplan.operators.feature_catalog import GRAINS
from zoneplan.operators.feature_sets import FeatureSetSpec
from zoneplan.operators.training import DEFAULT_SETTINGS, BoostingSettings
from zoneplan.plans import equations, features, targets
from zoneplan.plans.equations import HistoryPeriod
from zoneplan.plans.models import resolve_model_path, train_and_save
from zoneplan.plans.publication import FeaturePublication
from zoneplan.plans.stages import StageRunner
from zoneplan.plans.targets import TargetInputs, TargetRules
from zoneplan.session import run_concurrently
from zoneplan.sources import files
from zoneplan.sources.catalog import NamedTable
from zoneplan.sources.tables import Table, read_table
from zoneplan.sources.warehouse import Warehouse


@dataclass(frozen=True)
class MonthlyRefresh:
    """A monthly run, saved in a subfolder of ``output_dir`` keyed by as-of date and arguments.

    Each stage saves its output and is skipped once complete, so rerunning with the same arguments
    resumes an interrupted job. ``model`` is either the path of a saved model or the spec of a
    training set on which to train a new one with ``settings``.

    If ``database`` is set, features and histories are stored there as catalog tables instead. The
    names prediction_set, training_set, history_long and history_recent are repointed as each table
    completes. The run itself reads only its own tables, so another run cannot change its inputs.
    """

    warehouse: Warehouse
    rules: TargetRules
    long_history: HistoryPeriod
    recent_history: HistoryPeriod
    model: str | FeatureSetSpec
    output_dir: str
    settings: BoostingSettings = DEFAULT_SETTINGS
    database: str | None = None

    @property
    def folder(self) -> str:
        """The output folder for this run's stages."""
        return self._stages.folder

    def run(self) -> DataFrame:
        """Run the pending stages and return the month's targets."""
        warehouse = self.warehouse
        rules = self.rules
        run_stage = self._stages.stage
        self._stages.start()
        prediction_spec = FeatureSetSpec.for_prediction(rules.as_of)
        tasks = [
            partial(self._feature_set, prediction_spec, "prediction"),
            self._model,
            self._sheet,
        ]
        inputs = TargetInputs(*run_concurrently(warehouse.spark, tasks))

        folder = run_stage(
            "month", partial(targets.run_monthly_targets, warehouse, rules, inputs)
        )
        targets_df = warehouse.spark.read.parquet(targets.targets_path(folder))
        run_stage(
            "review", partial(targets.write_all_reviews, warehouse, rules, targets_df)
        )
        return targets_df

    def run_and_review(self) -> DataFrame:
        """Run the job and return the combined rows of the four reviews of the exported targets."""
        self.run()
        return self.warehouse.spark.read.parquet(
            targets.reviews_path(f"{self.folder}/review")
        )

    @cached_property
    def _stages(self) -> StageRunner:
        spark = self.warehouse.spark
        model_key = (self.model, self.settings)
        if isinstance(self.model, str):
            # Include the modification time so that a model overwritten in place starts a new run.
            path = resolve_model_path(spark, self.model)
            model_key = (path, files.get_modification_time(spark, path))
        history_periods = self.long_history, self.recent_history
        parameters = (
            *self.warehouse.origin,
            self.rules,
            *history_periods,
            model_key,
            self.database,
        )
        return StageRunner(spark, f"{self.output_dir}/{self.rules.as_of}", parameters)

    def _feature_set(self, spec: FeatureSetSpec, name: str) -> Table:
        if self.database:
            names = f"{self.database}.features", f"{self.database}.{name}_set"
            publication = FeaturePublication(self.warehouse, spec, *names)
            publication.run()
            return publication.feature_set
        folder = f"{self.folder}/{name}"
        is_pending = self._stages.is_open
        pending_grains = [
            g for g in GRAINS if is_pending(features.feature_table_path(folder, g))
        ]
        if pending_grains:
            features.save_feature_tables(
                self.warehouse, spec.period, folder, pending_grains, replace=True
            )
        if is_pending(features.feature_set_path(folder)):
            features.save_feature_set(self.warehouse, spec, folder, replace=True)
        return features.feature_set_path(folder)

    def _model(self) -> str:
        if isinstance(self.model, str):
            return self.model
        training_set = read_table(
            self.warehouse.spark, self._feature_set(self.model, "training")
        )
        train = partial(train_and_save, training_set, settings=self.settings)
        return self._stages.stage("model", train)

    def _history(self, period: HistoryPeriod, name: str) -> Table:
        spark = self.warehouse.spark
        save = partial(equations.save_history, self.warehouse, period)
        if not self.database:
            return self._stages.stage(name, partial(save, replace=True))
        run_table = NamedTable(spark, f"{self.database}.{name}_{self._stages.digest}")
        if not run_table.exists():
            save(run_table)
        NamedTable(spark, f"{self.database}.{name}").release(run_table)
        return run_table

    def _sheet(self) -> str:
        long_table = self._history(self.long_history, "history_long")
        recent_table = self._history(self.recent_history, "history_recent")
        publish = partial(
            equations.publish_equations, self.warehouse, long_table, recent_table
        )
        return equations.equation_sheet_path(self._stages.stage("equations", publish))
