"""Online training of a topic model from the click feed."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from clickloom.models.topics import TopicModel, TopicSettings
from clickloom.operators.corpus import Pair, count_cooccurrences
from clickloom.operators.feed import distinct_clicks
from clickloom.sources.batch_tables import AppendTable
from clickloom.streaming.base import StreamJob


class TopicUpdates(StreamJob):
    """Updates a topic model on every micro-batch. The weights depend on batch boundaries."""

    @cached_property
    def versions(self) -> AppendTable:
        """Model snapshots, one per micro-batch."""
        return AppendTable(self.spark, f"{self.folder}/models")

    def start(
        self,
        feed: DataFrame,
        pair: Pair = ("ip", "app"),
        settings: TopicSettings = TopicSettings(),
    ) -> StreamingQuery:
        """Consume the click feed. `settings` are ignored when resuming from a saved model."""

        def update_model(batch_id: int, clicks: DataFrame) -> None:
            if not self.versions.has(batch_id):
                model = self.model() or TopicModel.untrained(self.spark, settings)
                model.updated(count_cooccurrences(clicks, [pair])).save(
                    self.versions.path(batch_id)
                )

        return self._start(
            distinct_clicks(feed.select("click_id", *pair)), update_model
        )

    def model(self) -> TopicModel | None:
        """Load the latest saved model, or return None before the first micro-batch."""
        latest = self.versions.latest()
        return (
            None
            if latest is None
            else TopicModel.load(self.spark, self.versions.path(latest))
        )

    def read(self) -> DataFrame:
        """Return the weight of each token in each topic."""
        return (
            self.model() or TopicModel.untrained(self.spark, TopicSettings())
        ).terms()
