"""Streaming jobs that score incoming rows with a prebuilt index, model or rule set."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from affinity.jobs import articles, baskets, talent
from affinity.operators.keywords import SUPPLY
from affinity.operators.matching import CandidateIndex
from affinity.runtime import materialize_counting, repartition_small_scan
from affinity.streaming.feeds import start_append_stream
from affinity.workspace import Workspace

ARTICLE_TABLE = "article_stream_classes"
SUGGESTION_TABLE = "basket_suggestions"


def match_demands(workspace: Workspace, demands: DataFrame) -> StreamingQuery:
    """Append the top ten supply matches for each incoming demand to the interim recommendations.

    Supply records are indexed once, when the stream starts.
    """
    supply_index = CandidateIndex(
        talent.candidates(talent.read_records(workspace, SUPPLY))
    )

    def match_batch(batch_df: DataFrame) -> DataFrame:
        matches_df = supply_index.search(
            materialize_counting(talent.subjects(batch_df))
        )
        return talent.format_matches(matches_df, talent.FIRST_MODE)

    return start_append_stream(workspace, talent.INTERIM_TABLE, demands, match_batch)


def classify_articles(workspace: Workspace, arriving: DataFrame) -> StreamingQuery:
    """Append each incoming article's predicted class, using the saved model without retraining."""
    model = articles.load_model(workspace)
    return start_append_stream(
        workspace,
        ARTICLE_TABLE,
        arriving,
        lambda batch_df: articles.classify(model, repartition_small_scan(batch_df)),
    )


def suggest_goods(workspace: Workspace, lines: DataFrame) -> StreamingQuery:
    """Append the top recommended item for each incoming basket, using stored association rules."""
    rules = baskets.load_rules(workspace)

    def recommend_items(batch_df: DataFrame) -> DataFrame:
        return rules.best_suggestion(
            baskets.parse_baskets(repartition_small_scan(batch_df)), "line_no"
        )

    return start_append_stream(workspace, SUGGESTION_TABLE, lines, recommend_items)
