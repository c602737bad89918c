"""Detect benchmark items in documents, including variants with different numbers, names or units.

Both sides are normalized to templates: "Ann walks 3 miles" and "Raj Patel walks twenty-five km"
both become ``<name> WALKS <number> <unit>``. Sliding windows of template tokens are hashed and
joined. A passage of matching windows counts only if it substitutes the item's placeholders
consistently. Name detection relies on capitalization, so the plain words are also joined to catch
copies that differ in case. Only built-in DataFrame functions are used, and only windows that occur
in the benchmark are aggregated.

These shared windows form a document's *excerpt*. Excerpts are deduplicated before the join with
the items, so a passage shared by many documents and many items does not cause a join explosion.

A window made up mostly of placeholders would match any table of numbers or list of names. It
counts only if its passage covers the item's entire template or also contains an informative window
(``is_telling``), in which at least half the tokens are literals. An item with no literal tokens
matches only on its plain words.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from affinity.functions.binding import let, once
from affinity.llm.rows import document_key, keyed, text_or_empty
from affinity.operators.joins import LookupTable
from affinity.runtime import materialize

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"

# Number words, measurement and currency units, and common sentence openers that are not names.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen half
""".upper().split()
UNITS = """
    mm cm m km millimeter millimeters centimeter centimeters meter meters metre metres kilometer
    kilometers kilometre kilometres inch inches foot feet ft yard yards mile miles acre acres
    mg g kg gram grams kilogram kilograms ton tons tonne tonnes ounce ounces oz pound pounds lb lbs
    ml l liter liters litre litres gallon gallons pint pints quart quarts cup cups
    second seconds minute minutes hour hours day days week weeks month months year years
    mph kph knots degree degrees celsius fahrenheit kelvin watt watts volt volts joule joules
    calorie calories kb mb gb percent dollar dollars euro euros cent cents yen rupee rupees
    % ° $ € £ ¥ ₹
""".upper().split()
SENTENCE_OPENERS = """
    a after all an and answer are as assume at before but by calculate can compute consider
    determine did do does each every explain find for from given he her his how if in is it its let
    no not now of on or question she since so solve suppose that the their then there these they
    this to was we were what when where which while who why with write you
""".upper().split()

# In scripts written without spaces, each character is treated as a word.
_CJK_RANGES = r"぀-ヿ㐀-鿿"
_LETTER = rf"[\p{{L}}\p{{M}}&&[^{_CJK_RANGES}]]"
_NUMERIC_PATTERN = r"[0-9]++(?:[.,][0-9]++)*+"
_MAX_WORDS_PER_VALUE = 6


@dataclass(frozen=True)
class OverlapThresholds:
    """Minimum overlap required for a document to match a benchmark item.

    Matches must span at least ``window`` consecutive words and total at least ``min_words``. Items
    shorter than either threshold must match in full. Items with fewer than ``min_item_words`` words
    are too short to match.
    """

    window: int = 8
    min_words: int = 13
    min_item_words: int = 5


def canonicalize(text: Column) -> Column:
    """Tokenize text into case-folded ``values`` without punctuation and a parallel ``template``.

    A value is a single word, or a full name or number whose words are separated only by a space or
    a hyphen.
    """

    def to_template_token(raw_token: Column, value: Column) -> Column:
        first_char_code = F.ascii(value)
        first_word = F.substring_index(value, " ", 1)
        is_name = (
            (F.ascii(raw_token) == first_char_code)
            & (raw_token != value)
            & ~value.isin(SENTENCE_OPENERS)
        )
        return (
            F.when(
                first_char_code.between(ord("0"), ord("9"))
                | first_word.isin(NUMBER_WORDS),
                NUMBER,
            )
            .when(value.isin(UNITS), UNIT)
            .when(is_name, NAME)
            .otherwise(value)
        )

    def build_forms(raw_tokens: Column) -> Column:
        # Uppercasing folds more variants than lowercasing, e.g. ß and SS.
        return let(
            F.transform(
                raw_tokens,
                lambda token: F.replace(F.upper(token), F.lit("-"), F.lit(" ")),
            ),
            lambda values: F.struct(
                values.alias("values"),
                F.zip_with(raw_tokens, values, to_template_token).alias("template"),
            ),
        )

    return let(
        F.regexp_extract_all(text, F.lit(_build_value_pattern()), 0), build_forms
    )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: OverlapThresholds = OverlapThresholds(),
) -> DataFrame:
    """Return one row per document ``key`` and matching benchmark item (``item_id``, ``text``).

    ``matched_words`` counts how many of the ``item_words`` were found. ``reparameterised`` is true
    if some matched only with different placeholder values. Duplicate rows on either side count
    once, and null IDs are treated as valid IDs. Null and empty texts never match.
    """
    doc_excerpts, leaks = _find_leaking_excerpts(docs, benchmark, thresholds)
    return LookupTable(leaks, "excerpt").attach(doc_excerpts).drop("excerpt")


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: OverlapThresholds = OverlapThresholds(),
) -> DataFrame:
    """Return ``doc_id``, ``contaminated`` and ``n_items`` for every row, including duplicates.

    ``coverage`` is the largest fraction of any one item matched by ``find_leaks``, and
    ``reparameterised`` is true if any matched item had its values changed. Other columns are
    ignored. If the benchmark is empty, no rows are flagged.
    """
    doc_excerpts, leaks = _find_leaking_excerpts(docs, benchmark, thresholds)
    summary = leaks.groupBy("excerpt").agg(
        F.count("*").alias("n_items"),
        F.max(F.col("matched_words") / F.col("item_words")).alias("coverage"),
        F.bool_or("reparameterised").alias("reparameterised"),
    )
    summary = LookupTable(summary, "excerpt").attach(doc_excerpts).drop("excerpt")
    doc_stats = LookupTable(summary, "key").attach(
        docs.select(document_key().alias("key")), "left"
    )
    doc_stats = doc_stats.fillna(
        {"n_items": 0, "coverage": 0.0, "reparameterised": False}
    )
    is_contaminated = (F.col("n_items") > 0).alias("contaminated")
    return doc_stats.select(
        "key.doc_id", is_contaminated, "n_items", "coverage", "reparameterised"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: OverlapThresholds = OverlapThresholds(),
) -> DataFrame:
    """Return the rows with no ``find_leaks`` match, preserving all columns and duplicates."""
    doc_excerpts, leaks = _find_leaking_excerpts(docs, benchmark, thresholds)
    contaminated_keys = (
        LookupTable(leaks.select("excerpt").distinct(), "excerpt")
        .attach(doc_excerpts)
        .select("key")
    )
    return (
        LookupTable(contaminated_keys, "key")
        .attach(keyed(docs, document_key()), "left_anti")
        .select("row.*")
    )


def _find_leaking_excerpts(
    docs: DataFrame, benchmark: DataFrame, thresholds: OverlapThresholds
) -> tuple[DataFrame, DataFrame]:
    """Return each document ``key`` that has an ``excerpt``, and the items matched per excerpt."""
    item_windows = _build_item_windows(benchmark, thresholds)
    shared_windows = _find_shared_windows(docs, item_windows)
    excerpts = shared_windows.select("excerpt", "start", "values", "window").distinct()
    matches = _match_windows(excerpts, item_windows)

    aliases = {"form": "kind", "item_values": "was", "values": "now", "places": "place"}
    pairs = F.arrays_zip(
        *(F.col(column).alias(field) for column, field in aliases.items())
    )
    aligned = matches.withColumn("pair", F.explode(pairs))
    # A passage is one alignment of an item with an excerpt, so the item's length bounds its size.
    passages = aligned.groupBy(
        "excerpt", "item", "item_words", "length", "is_template", "shift"
    )
    passages = passages.agg(
        F.collect_set("pair").alias("passage"),
        F.bool_or("is_telling").alias("is_telling"),
    )
    passages = passages.filter(
        F.col("is_telling") | (F.size("passage") == F.col("length"))
    )
    matched_tokens = passages.filter(_is_consistent(F.col("passage"))).select(
        "*", F.inline("passage")
    )
    matched_tokens = matched_tokens.withColumn(
        "place", F.explode(_word_positions(F.col("was"), F.col("place")))
    )
    matched_positions = matched_tokens.groupBy(
        "excerpt", "item", "item_words", "place"
    ).agg(F.bool_and(F.col("was") != F.col("now")).alias("is_changed"))
    leaks = matched_positions.groupBy("excerpt", "item", "item_words").agg(
        F.count("*").alias("matched_words"),
        F.bool_or("is_changed").alias("reparameterised"),
    )
    meets_threshold = F.col("matched_words") >= F.least(
        F.lit(thresholds.min_words), "item_words"
    )
    return shared_windows.select("key", "excerpt").distinct(), leaks.filter(
        meets_threshold
    ).select(
        "excerpt", "item.item_id", "item_words", "matched_words", "reparameterised"
    )


def _match_windows(excerpts: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Match excerpt windows to item windows at each ``shift`` where they share an anchor.

    Non-anchor windows are also joined on position, so a table of numbers does not fan out to
    every item.
    """
    anchored = LookupTable(item_windows.filter("is_anchor"), "window").attach(excerpts)
    anchored = anchored.withColumn("shift", F.col("start") - F.col("item_start"))
    alignments = (
        anchored.filter("is_template").select("excerpt", "item", "shift").distinct()
    )
    expected = LookupTable(item_windows.filter("NOT is_anchor"), "item").attach(
        alignments
    )
    expected = expected.withColumn("start", F.col("item_start") + F.col("shift"))
    return anchored.unionByName(expected.join(excerpts, ["excerpt", "start", "window"]))


def _find_shared_windows(docs: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Return each document's windows found in any item, with their combined hash as ``excerpt``."""
    widths = [width for (width,) in item_windows.select("width").distinct().collect()]
    forms = _build_text_forms(docs).withColumn(
        "width", F.explode(F.lit(widths).cast("array<int>"))
    )
    windows = _sliding_windows(forms, "values").select(
        "key", "is_template", "start", "values", "window"
    )
    # Select only the hashes, which can still be broadcast when the items' words are far too large.
    shared = LookupTable(item_windows.select("window").distinct(), "window").attach(
        windows, "left_semi"
    )
    excerpt_hash = F.bit_xor(F.xxhash64("start", "values", "window")).over(
        Window.partitionBy("key")
    )
    min_start = F.min("start").over(Window.partitionBy("key", "is_template"))
    shared = (
        shared.distinct()
        .repartition("key")
        .withColumn("start", F.col("start") - min_start)
    )
    return materialize(shared.withColumn("excerpt", excerpt_hash))


def _build_value_pattern() -> str:
    def build_alternation(words: list[str]) -> str:
        # A lookahead on up to three leading characters rejects most other words early.
        prefix_classes = (
            "".join(sorted(set(letters))) for letters in list(zip(*words))[:3]
        )
        return (
            f"(?i:(?=[{']['.join(prefix_classes)}])(?:{'|'.join(words)}))(?!{_LETTER})"
        )

    number = build_alternation(NUMBER_WORDS)
    name = rf"(?=\p{{Lu}}\p{{Ll}})(?!{build_alternation(SENTENCE_OPENERS)}|{number}){_LETTER}++"
    quantifier = f"{{0,{_MAX_WORDS_PER_VALUE - 1}}}+"
    return (
        f"(?:{_NUMERIC_PATTERN}|{number})(?:[ -]{number}){quantifier}|{name}(?:[ -]{name}){quantifier}"
        rf"|{_LETTER}++|[{_CJK_RANGES}\p{{Sc}}%°]"
    )


def _build_text_forms(docs: DataFrame) -> DataFrame:
    """Return a plain-word row and a template row per text, each with ``form`` and ``values``."""
    forms = once(canonicalize(text_or_empty())).alias("forms")
    df = docs.select(document_key().alias("key"), "text").select("key", forms)
    words = F.split(F.array_join("forms.values", " "), " ")
    df = df.filter(F.size("forms.values") > 0).withColumn("words", once(words))
    df = df.withColumn("is_template", F.explode(F.lit([False, True])))
    return df.withColumns(
        {
            name: F.when(F.col("is_template"), F.col(field)).otherwise(F.col("words"))
            for name, field in (("form", "forms.template"), ("values", "forms.values"))
        }
    )


def _sliding_windows(forms: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode each form into hashed windows of ``width`` tokens, slicing ``extra_cols`` to match."""
    n_windows = F.size("form") - F.col("width") + 1
    starts = F.explode(F.when(n_windows > 0, F.sequence(F.lit(1), n_windows)))
    slices = {name: F.slice(name, "start", "width") for name in ("form", *extra_cols)}
    windows = forms.withColumn("start", starts).withColumns(slices)
    return windows.withColumn("window", F.xxhash64("is_template", "form"))


def _build_item_windows(
    benchmark: DataFrame, thresholds: OverlapThresholds
) -> DataFrame:
    items = _build_text_forms(
        benchmark.select(F.col("item_id").alias("doc_id"), "text").distinct()
    )
    width = F.least(F.size("form"), F.lit(thresholds.window))
    width = F.greatest(width, F.lit(min(thresholds.min_item_words, thresholds.window)))
    # A word has the same position in both forms, so it is counted once if both match it.
    positions_by_value = F.transform(
        "forms.values", lambda v, i: _word_positions(v, i * _MAX_WORDS_PER_VALUE)
    )
    start_positions = F.transform(
        positions_by_value, lambda value_positions: value_positions[0]
    )
    positions = F.when(F.col("is_template"), start_positions).otherwise(
        F.flatten(positions_by_value)
    )
    size_cols = {
        "width": width,
        "length": F.size("form"),
        "item_words": F.size("words"),
    }
    items = items.withColumns(size_cols)
    windows = _sliding_windows(
        items.withColumn("places", once(positions)), "values", "places"
    )
    n_literals = F.col("width") - F.size(F.filter("form", _is_placeholder))
    # The window with the most literals is also an anchor, so a full template match always aligns.
    window_spec = Window.partitionBy("key", "is_template").orderBy(
        F.desc("n_fixed"), "start"
    )
    is_informative = 2 * F.col("n_fixed") >= F.col("width")
    windows = windows.withColumn("n_fixed", n_literals).withColumns(
        {
            "is_telling": is_informative,
            "is_anchor": is_informative | (F.row_number().over(window_spec) == 1),
            "most_fixed": F.first("n_fixed").over(window_spec),
        }
    )
    return materialize(
        windows.filter("most_fixed > 0").select(
            F.struct(F.col("key.doc_id").alias("item_id"), "key.digest").alias("item"),
            F.col("start").alias("item_start"),
            F.col("values").alias("item_values"),
            *("item_words", "places", "form", "is_template", "width", "window"),
            *("length", "is_telling", "is_anchor"),
        )
    )


def _word_positions(value: Column, start: Column) -> Column:
    return F.sequence(start, start + F.regexp_count(value, F.lit(" ")))


def _is_placeholder(word: Column) -> Column:
    return word.isin(NUMBER, NAME, UNIT)


def _is_consistent(passage: Column) -> Column:
    """Check that each item value maps to a single value and distinct names remain distinct."""

    def count_distinct(words: Column, *fields: str) -> Column:
        values = F.transform(
            words, lambda word: F.concat_ws(" ", *map(word.getField, fields))
        )
        return F.size(F.array_distinct(values))

    placeholders = F.filter(passage, lambda word: _is_placeholder(word["kind"]))
    names = F.filter(passage, lambda word: word["kind"] == NAME)
    has_unique_mapping = count_distinct(placeholders, "was", "now") == count_distinct(
        placeholders, "was"
    )
    return has_unique_mapping & (
        count_distinct(names, "was") == count_distinct(names, "now")
    )
