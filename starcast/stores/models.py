"""Model registry that stores trained models and tracks the active one for scoring."""

import uuid

from pyspark.sql import SparkSession

from starcast.operators.boosting import BoostedTrees
from starcast.storage import list_child_names, publish, read_text, write_text


class ModelRegistry:
    """An append-only model registry. The latest promotion determines the active model.

    A promotion is published atomically after its model is saved, so an interrupted refresh
    leaves the previous model active.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def add(self, model: BoostedTrees, name_prefix: str) -> str:
        """Save a model without promoting it, and return its name."""
        name = f"{name_prefix}-{uuid.uuid4().hex[:8]}"
        model.save(self.spark, f"{self.path}/models/{name}")
        return name

    def promote(self, name: str) -> None:
        promotion_id = max(map(int, self._promotions()), default=-1) + 1
        publish(
            self.spark,
            f"{self.path}/promotions/{promotion_id:08d}",
            lambda pending_dir: write_text(
                self.spark, f"{pending_dir}/model_name", name
            ),
        )

    def name_in_use(self) -> str | None:
        promotions = self._promotions()
        if not promotions:
            return None
        return read_text(
            self.spark, f"{self.path}/promotions/{promotions[-1]}/model_name"
        )

    def model_in_use(self) -> BoostedTrees:
        name = self.name_in_use()
        if name is None:
            raise FileNotFoundError(f"no model has been promoted in {self.path}")
        return BoostedTrees.load(self.spark, f"{self.path}/models/{name}")

    def _promotions(self) -> list[str]:
        names = list_child_names(self.spark, f"{self.path}/promotions")
        return [name for name in names if name.isdigit()]
