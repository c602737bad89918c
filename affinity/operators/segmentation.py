"""Word segmentation and keyword extraction for text that may have no spaces between words.

Each distinct out-of-vocabulary (OOV) token is joined to the lexicon on word suffixes and split into
its minimum-cost segmentation. The cost depends only on the token and the lexicon, so segmentation
is consistent regardless of the token's length or how many records contain it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from affinity.functions.binding import let
from affinity.functions.text import inverse_document_frequency
from affinity.operators.joins import LookupTable, estimate_total_bytes
from affinity.operators.keywords import (
    RECORD_GROUP_KEYS,
    KEYWORDS_PER_TEXT,
    RECORD_KEYS,
)
from affinity.operators.ranking import top_k_per_group
from affinity.runtime import materialize, materialize_with_metrics

# Score weights per word class, and the boost for occurrences in the title.
# The last three classes are inferred from the characters of words the lexicon does not classify.
CLASS_WEIGHTS = {
    "term": 1.5,
    "noun": 1.0,
    "verb": 0.6,
    "adjective": 0.4,
    "function": 0.05,
    "other": 0.8,
    "code": 0.3,
    "number": 0.1,
}
TITLE_WEIGHT = 3.0

_SEPARATORS = r"[^\p{L}\p{M}\p{N}]+"
_SUFFIX_LENGTH = 3
# A lexicon word has a fixed cost; an OOV segment has a lower base cost plus a per-character cost.
# As a result, an incidental two-letter match does not split an OOV word, but two ideographs do.
_WORD_COST = 12
_UNLISTED_COST = 6
_LETTER_COST = 5
_IDEOGRAPH_COST = 15
_FIRST_IDEOGRAPH = "\N{CJK RADICAL REPEAT}"


def extract_weighted_keywords(
    records: DataFrame, word_list: DataFrame, k: int = KEYWORDS_PER_TEXT
) -> DataFrame:
    """Extract the top ``k`` keywords from each record's ``title`` and ``content``.

    A word's ``score`` is its title-boosted TF-IDF multiplied by its ``word_class`` weight.
    If a ``word`` is listed under several classes, the highest-weighted class is used.
    """
    entries = _entries(word_list)
    entries, (max_word_length, n_bytes) = materialize_with_metrics(
        entries, longest=F.max(F.length("word")), n_bytes=estimate_total_bytes(entries)
    )
    lexicon = LookupTable(entries, "word", n_bytes=n_bytes)
    exploded_texts = F.posexplode(F.array("content", "title")).alias("is_title", "text")
    exploded_tokens = F.explode(
        F.array_remove(F.split(F.lower("text"), _SEPARATORS), "")
    ).alias("word")
    tokens = records.select(*RECORD_KEYS, exploded_texts).select(
        *RECORD_KEYS, "is_title", exploded_tokens
    )
    oov_tokens = lexicon.attach(tokens.select("word"), "left_anti").distinct()
    segments = LookupTable(
        _segment_runs(oov_tokens, entries, max(max_word_length, 1)), "word"
    ).attach(tokens, "left")
    segments = segments.withColumn(
        "word", F.explode(F.coalesce("words", F.array("word")))
    )
    count_exprs = F.count("*").alias("frequency"), F.sum("is_title").alias("in_title")
    word_counts = materialize(segments.groupBy(*RECORD_KEYS, "word").agg(*count_exprs))

    doc_freqs = lexicon.attach(
        word_counts.groupBy("word").agg(F.count("*").alias("df")), "left"
    )
    word_classes = doc_freqs.withColumn(
        "word_class", F.coalesce("word_class", _infer_word_class())
    )
    boosted_tf = F.col("frequency") + (TITLE_WEIGHT - 1) * F.col("in_title")
    idf = inverse_document_frequency(F.col("df"), records.count())
    classified_df = LookupTable(word_classes, "word").attach(word_counts)
    scored_df = classified_df.select(
        *RECORD_KEYS,
        F.col("word").alias("keyword"),
        "word_class",
        "frequency",
        (F.col("in_title") > 0).alias("in_title"),
        (_class_weight(F.col("word_class")) * boosted_tf * idf).alias("score"),
    )
    return top_k_per_group(
        scored_df, RECORD_GROUP_KEYS, [F.desc("score"), "keyword"], k, "keyword_rank"
    )


def _entries(word_list: DataFrame) -> DataFrame:
    """Return one normalized row per single-token ``word``, with its ``word_class`` if known."""
    word, word_class = (F.lower(F.trim(name)) for name in ("word", "word_class"))
    valid_df = word_list.filter((word != "") & ~word.rlike(_SEPARATORS))
    top_class = F.max_by(word_class, _class_weight(word_class)).alias("word_class")
    return valid_df.groupBy(word.alias("word")).agg(top_class)


def _segment_runs(
    tokens: DataFrame, entries: DataFrame, max_word_length: int
) -> DataFrame:
    """Segment each token, returning the token as ``word`` and its segments as ``words``."""

    def build_windows(chars: Column) -> Column:
        # Slicing a character array costs the same at any offset, unlike slicing a long string.
        def window_ending_at(_: Column, position: Column) -> Column:
            length = F.least(position + 1, F.lit(max_word_length))
            return F.array_join(F.slice(chars, position + 2 - length, length), "")

        return F.transform(chars, window_ending_at)

    exploded_windows = F.posexplode(let(F.split("word", ""), build_windows)).alias(
        "place", "window"
    )
    windows = tokens.select(F.unhex(F.sha1("word")).alias("run"), exploded_windows)
    suffixes = F.array(
        *(F.substring("window", -n, n) for n in range(1, _SUFFIX_LENGTH + 1))
    )
    windows = windows.withColumn("ending", F.explode(F.array_distinct(suffixes)))
    words_by_suffix = entries.groupBy(
        F.substring("word", -_SUFFIX_LENGTH, _SUFFIX_LENGTH).alias("ending")
    )
    words_by_suffix = LookupTable(
        words_by_suffix.agg(F.collect_list("word").alias("words")), "ending"
    )
    matching_words = F.filter("words", lambda word: F.endswith(F.col("window"), word))
    matched_df = words_by_suffix.attach(windows, "left").select(
        "run",
        "place",
        F.substring("window", -1, 1).alias("letter"),
        matching_words.alias("words"),
    )
    steps = matched_df.repartition("run").groupBy("run", "place", "letter")
    steps = steps.agg(F.flatten(F.collect_list("words")).alias("words")).groupBy("run")
    sorted_steps = F.sort_array(F.collect_list(F.struct("place", "letter", "words")))
    steps = steps.agg(sorted_steps.alias("steps"))
    words = _min_cost_segmentation(F.col("steps"), max_word_length)
    return steps.select(
        F.array_join("steps.letter", "").alias("word"), words.alias("words")
    )


def _min_cost_segmentation(steps: Column, max_word_length: int) -> Column:
    """Find a token's minimum-cost segmentation using dynamic programming.

    Each step is a character and the lexicon words that end at it. The state tracks the best path
    to each recent position (latest first) and the best path that ends in an extendable OOV segment.
    """

    def make_path(cost: Column, *text_parts: Column) -> Column:
        return F.struct(cost.alias("cost"), F.concat(*text_parts).alias("text"))

    def make_state(best_paths: Column, oov_path: Column) -> Column:
        return F.struct(best_paths.alias("best"), oov_path.alias("growing"))

    def update_state(state: Column, step: Column) -> Column:
        def append_segment(
            segment: Column, segment_cost: Column | int = _WORD_COST
        ) -> Column:
            prefix = state["best"][F.length(segment) - 1]
            return make_path(
                prefix["cost"] + segment_cost, prefix["text"], F.lit(" "), segment
            )

        char = step["letter"]
        prev_oov_path = state["growing"]
        char_cost = F.when(char >= _FIRST_IDEOGRAPH, _IDEOGRAPH_COST).otherwise(
            _LETTER_COST
        )
        extended_path = make_path(
            prev_oov_path["cost"] + char_cost, prev_oov_path["text"], char
        )
        oov_path = F.least(
            extended_path, append_segment(char, _UNLISTED_COST + char_cost)
        )
        best_path = F.least(
            oov_path,
            F.array_min(F.transform(step["words"], lambda w: append_segment(w))),
        )
        return make_state(
            F.slice(F.concat(F.array(best_path), state["best"]), 1, max_word_length),
            oov_path,
        )

    initial_state = make_state(
        F.array(make_path(F.lit(0), F.lit(""))),
        make_path(F.lit(_UNLISTED_COST), F.lit("")),
    )
    return F.split(
        F.ltrim(F.aggregate(steps, initial_state, update_state)["best"][0]["text"]), " "
    )


def _class_weight(word_class: Column) -> Column:
    weights = F.create_map(
        *(F.lit(item) for pair in CLASS_WEIGHTS.items() for item in pair)
    )
    return F.try_element_at(weights, word_class)


def _infer_word_class() -> Column:
    word = F.col("word")
    inferred_class = F.when(~word.rlike(r"\p{L}"), "number").when(
        word.rlike(r"\p{N}"), "code"
    )
    return inferred_class.otherwise("other")
