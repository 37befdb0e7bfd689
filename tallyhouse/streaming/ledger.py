"""Streaming job that maintains the reward ledger from the event stream."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.reward_fact import RewardFact
from tallyhouse.streaming.base import StreamJob


class RewardLedger(StreamJob):
    """Updates ``fct_rewards`` by applying each micro-batch as an incremental ``RewardFact`` load."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.fact = RewardFact(spark, folder)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.fact.apply(batch_id, batch_df)

    def read(self) -> DataFrame:
        return self.fact.ledger.read().drop("changed_in")
