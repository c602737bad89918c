"""License detection with ordered signature rules, using only DataFrame functions and no shuffle.

A single-pass keyword prefilter selects the rules to run on each text. Rules match against words
tagged with their positions (``mit@7 license@8``), so each match includes its own span. Overlapping
detections are then resolved by priority and containment.
"""

import json
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from affinity.functions.binding import let, once
from affinity.llm.license_rules import BASE_PHRASES, DISCLAIMED, RULES, LicenseRule
from affinity.llm.rows import text_or_empty

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_RULE_SCHEMA = (
    "label: string, keyword: string, pattern: string, priority: int, confidence: double"
)
_BASE_RULES = [
    LicenseRule(label, phrase.split()[0], phrase, 0, 0.0)
    for phrase, label in BASE_PHRASES.items()
]


def scan_licenses(docs: DataFrame, rules: Sequence[LicenseRule] = RULES) -> DataFrame:
    """Detect the licenses mentioned in each row's full text.

    ``detections`` holds the unsuppressed rule matches, and ``base_places`` all base phrase matches.
    Each match has a ``label``, a ``confidence`` and the 0-based positions of its ``first`` and
    ``last`` word out of ``n_words``. ``labels`` is the sorted union of the labels in both arrays,
    and ``score`` is the highest confidence, or 0 if there are no detections.

    Null or empty text has no words. Null ids and duplicate rows are scanned normally, columns other
    than ``doc_id`` and ``text`` are ignored, and empty input returns an empty result.
    """
    lowercased = F.translate(text_or_empty(), ascii_uppercase, ascii_lowercase)
    words = F.regexp_extract_all(lowercased, F.lit(_WORD_PATTERN), 0)
    all_keywords = sorted({rule.keyword for rule in (*rules, *_BASE_RULES)})
    keywords = F.array_intersect("words", _json_literal(all_keywords, "array<string>"))
    tagged_words = F.transform(
        "words", lambda word, i: F.concat(F.lit(" "), word, F.lit("@"), i)
    )
    tagged_text = F.when(F.size("keywords") > 0, F.array_join(tagged_words, ""))
    df = docs.select("doc_id", once(words).alias("words"))
    df = df.withColumn("keywords", once(keywords)).withColumn(
        "tagged", once(tagged_text)
    )
    df = df.withColumn("base_places", once(_match_rules(_BASE_RULES)))
    df = df.withColumn("detections", once(let(_match_rules(rules), _resolve_overlaps)))
    return df.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        "base_places",
        "detections",
        F.sort_array(F.array_union("base_places.label", "detections.label")).alias(
            "labels"
        ),
        F.coalesce(F.array_max("detections.confidence"), F.lit(0.0)).alias("score"),
    )


def _match_rules(rules: Sequence[LicenseRule]) -> Column:
    """Return all matches of the rules whose keyword is in the row, sorted by start position."""
    rule_records = [
        {**rule._asdict(), "pattern": _to_tagged_pattern(rule.pattern), "number": index}
        for index, rule in enumerate(rules)
    ]

    def find_matches(rule: Column) -> Column:
        return F.transform(
            F.regexp_extract_all("tagged", rule["pattern"], 0),
            lambda match: F.struct(
                F.regexp_extract(match, "@([0-9]+)", 1).cast("long").alias("first"),
                F.substring_index(match, "@", -1).cast("long").alias("last"),
                *(
                    rule[name].alias(name)
                    for name in ("number", "priority", "label", "confidence")
                ),
            ),
        )

    all_rules = _json_literal(
        rule_records, f"array<struct<{_RULE_SCHEMA}, number: int>>"
    )
    candidate_rules = F.filter(
        all_rules, lambda rule: F.array_contains("keywords", rule["keyword"])
    )
    candidate_rules = F.when(F.size("keywords") > 0, candidate_rules).otherwise(
        F.array()
    )
    return F.sort_array(F.flatten(F.transform(candidate_rules, find_matches)))


def _resolve_overlaps(found: Column) -> Column:
    """Drop disclaimers and any matches suppressed by an overlapping match.

    Matches are sorted, so overlapping ones are close together in the array. Finding the search
    radius first keeps the cost linear for texts with many matches.
    """

    def covers_all_overlaps(radius: Column) -> Column:
        shifted = F.slice(found, radius + 1, F.size(found))
        overlaps = F.zip_with(
            found, shifted, lambda match, later: later["first"] <= match["last"]
        )
        return ~F.array_contains(F.array_compact(overlaps), True)

    def filter_matches(radius: Column) -> Column:
        def should_keep(match: Column, index: Column) -> Column:
            window = F.slice(
                found, F.greatest(index - radius, F.lit(0)) + 1, 2 * radius + 1
            )
            return (match["label"] != DISCLAIMED) & ~F.exists(
                window, lambda x: _suppresses(x, match)
            )

        return F.filter(found, should_keep)

    return let(
        F.filter(F.lit([8**k for k in range(1, 10)]), covers_all_overlaps)[0],
        filter_matches,
    )


def _suppresses(other: Column, match: Column) -> Column:
    """Return whether ``other`` suppresses ``match``.

    With higher priority, any overlap is enough. With equal priority, ``other`` must contain
    ``match``, and rule order breaks ties between identical spans.
    """
    overlaps = (other["first"] <= match["last"]) & (match["first"] <= other["last"])
    contains = (other["first"] <= match["first"]) & (match["last"] <= other["last"])
    is_longer = other["last"] - other["first"] > match["last"] - match["first"]
    wins_tiebreak = contains & (is_longer | (other["number"] < match["number"]))
    return F.when(other["priority"] == match["priority"], wins_tiebreak).otherwise(
        overlaps & (other["priority"] > match["priority"])
    )


def _to_tagged_pattern(pattern: str) -> str:
    return f" (?:{pattern.replace(' ', '(?:@[0-9]++ )')})@[0-9]++"


def _json_literal(value: list, schema: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), schema)
