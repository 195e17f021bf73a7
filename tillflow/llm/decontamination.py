"""Detect benchmark contamination, including copies with changed numbers, names or units, using only Spark SQL functions.

Documents and benchmark items are normalised to templates with typed slots: "Mia walks 3 miles" becomes "<name> walks
<number> <unit>". Sliding windows (n-grams) of the templates are joined on their hashes, and nearby matches in a
document are merged into passages. A passage is contaminated if it is long enough and fills the item's slots
consistently: the name that replaces Mia must do so throughout and must not replace any other name.

Windows that repeat within or across items are deduplicated in the index, so each match is one row regardless of how
similar the items are. This can attribute a match to the wrong position, so a passage that fails only the consistency
check is realigned against every occurrence of its rarest window. Realignment treats items that differ only in their
slot values as one item.

A window that is mostly slots matches many lists of names or numbers. Unless it matches verbatim, it counts only
together with other matches on the same item, and the minimum number of non-slot tokens applies to their passage.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    arrays_zip,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    get,
    greatest,
    inline,
    lag,
    least,
    lit,
    lower,
    min_by,
    mode,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    upper,
    when,
    xxhash64,
    zip_with,
)

from tillflow.operators.joins import lookup_join
from tillflow.runtime import checkpoint

SLOTS = NUMBER, NAME, UNIT = "<number>", "<name>", "<unit>"

# Spelled-out English numbers.
ONES = "one two three four five six seven eight nine".split()
TEENS = "ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen nineteen".split()
TENS = "twenty thirty forty fifty sixty seventy eighty ninety".split()
OTHER_NUMBERS = "zero dozen hundred thousand million billion".split()
NUMBER_WORDS = [
    *ONES,
    *TEENS,
    *TENS,
    *(f"{tens}-{ones}" for tens in TENS for ones in ONES),
    *OTHER_NUMBERS,
]
# Units of money, length, mass, volume and time: those with a regular plural, then symbols and other forms.
REGULAR_UNITS = (
    "dollar euro cent pound millimeter millimetre centimeter centimetre meter metre kilometer kilometre yard mile acre "
    "milligram gram kilogram ounce ton tonne milliliter millilitre liter litre cup pint quart gallon "
    "second minute hour day week month year degree"
).split()
OTHER_UNITS = "$ € £ ¥ % percent yen mm cm m km inch inches foot feet ft mph mg g kg oz lb lbs ml sec min hr".split()
UNIT_WORDS = [*REGULAR_UNITS, *(f"{unit}s" for unit in REGULAR_UNITS), *OTHER_UNITS]
# Gendered pronouns change with the name, so they map to one token. It is not a slot: "her" may become "him" or "his".
PRONOUN = "<pronoun>"
PRONOUN_WORDS = "he she him her his hers himself herself".split()

# A token is a word, a number with its separators and ordinal suffix, or a currency or percent sign.
WORD_PATTERN = rf"[\p{{L}}\p{{M}}]++(?:-(?i:(?<=ty-)(?:{'|'.join(ONES)}))\b)?"
DIGITS_PATTERN = r"[0-9]++(?:[.,:/][0-9]++)*+(?i:(?:st|nd|rd|th)\b)?"
TOKEN_PATTERN = f"{WORD_PATTERN}|{DIGITS_PATTERN}|[$€£¥%]"

# Identifies one alignment of a text's matches to the benchmark. Alignment 0 attributes each match independently.
ALIGNMENT_KEY = ("text_key", "alignment")


@dataclass(frozen=True)
class ContaminationRules:
    """Thresholds for contamination detection. Lengths are in tokens."""

    # Sliding window size. A shorter item forms a single window.
    window: int = 8
    # A passage with fewer non-slot tokens would match any list of names or numbers, so it must match verbatim.
    # An item with fewer tokens in total never matches.
    min_fixed_tokens: int = 4
    # Matched tokens required to flag a passage. A shorter item must match in full.
    min_tokens: int = 13
    # Maximum number of unmatched tokens between two matches in the same passage.
    max_gap: int = 8
    # Minimum fraction of a passage's repeated slot values that must be substituted consistently.
    min_consistency: float = 0.75


def _template_token(token: Column, lowered: Column, with_names: bool) -> Column:
    # A single lookup rules out most words. Among unlisted tokens, only numbers sort before a colon.
    marker = (
        when(lowered.isin(NUMBER_WORDS), NUMBER)
        .when(lowered.isin(UNIT_WORDS), UNIT)
        .otherwise(PRONOUN)
    )
    slot = when(lowered.isin(NUMBER_WORDS + UNIT_WORDS + PRONOUN_WORDS), marker).when(
        lowered < ":", NUMBER
    )
    # Treat every mixed-case word as a name, since sentence boundaries depend on the text around a passage.
    slot = (
        slot.when((token != lowered) & (token != upper(token)), NAME)
        if with_names
        else slot
    )
    return slot.otherwise(lowered)


def _with_templates(texts: DataFrame, with_names: bool = True) -> DataFrame:
    """Replace ``text`` with its lower-case ``tokens`` and their ``template``."""
    tokenised = texts.withColumn(
        "written", regexp_extract_all("text", lit(TOKEN_PATTERN), 0)
    )
    template = zip_with(
        "written",
        "tokens",
        lambda token, lowered: _template_token(token, lowered, with_names),
    )
    normalised = tokenised.withColumn(
        "tokens", transform("written", lambda token: lower(token))
    )
    return normalised.withColumn("template", template).drop("text", "written")


def _array_window(column: str, start: Column, width: Column) -> Column:
    """Return ``width`` elements from ``start``. Inside a lambda, ``slice`` would copy the whole array on each call."""
    return transform(sequence(start, start + width - 1), lambda i: get(column, i))


def _hash_each_token(tokens: Column | str) -> Column:
    return transform(tokens, lambda token: xxhash64(token))


def _hash_sequence(tokens: str) -> Column:
    return xxhash64(_hash_each_token(tokens))


def _count_fixed_tokens() -> Column:
    return size(F.filter("template", lambda token: ~token.isin(*SLOTS)))


def _window_struct(start: Column, width: Column) -> Column:
    """Build a struct of a window's start, tokens and template. Slicing before the explode keeps rows small."""
    return struct(
        start.alias("start"),
        *(
            _array_window(name, start, width).alias(name)
            for name in ("tokens", "template")
        ),
    )


def _build_item_windows(benchmark: DataFrame, rules: ContaminationRules) -> DataFrame:
    """Return the windows of all items, both with and without name slots so that case-folded copies also match.

    Items share a ``shape`` if their templates are equal and their slot values repeat at the same positions.
    """
    items = benchmark.groupBy("text").agg(F.min("item_id").alias("item_id"))
    templates = _with_templates(items).union(_with_templates(items, with_names=False))
    width = least(size("template"), lit(rules.window))
    starts = sequence(lit(0), size("template") - width)
    slot_values = F.filter("tokens", lambda _, i: get("template", i).isin(*SLOTS))
    first_positions = transform("values", lambda value: array_position("values", value))
    item_features = templates.withColumn("values", slot_values).select(
        "item_id",
        xxhash64(_hash_sequence("template"), first_positions).alias("shape"),
        least(size("template"), lit(rules.min_tokens)).alias("needed"),
        (size("tokens") - size(array_distinct("tokens"))).alias("repeats"),
        "tokens",
        "template",
    )
    window_structs = transform(starts, lambda start: _window_struct(start, width))
    windows = item_features.select(
        "item_id", "shape", "needed", "repeats", inline(window_structs)
    )
    hashed = windows.withColumns(
        {
            "template_hash": _hash_sequence("template"),
            "token_hash": _hash_sequence("tokens"),
        }
    )
    return hashed.filter(size("tokens") >= rules.min_fixed_tokens).withColumnRenamed(
        "start", "item_start"
    )


def _find_matching_windows(texts: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Return the windows of each distinct text that match an item window: ``text_key, start, tokens, template``.

    The corpus scan keeps only hashes and positions. Tokens are extracted only for texts with a match.
    """
    widths = sorted(
        row[0] for row in item_windows.select(size("template")).distinct().collect()
    )
    num_windows = greatest(size("hashes") - col("width") + 1, lit(0))
    # Zip shifted slices to build sliding windows. Narrower windows are padded with nulls, which the hash ignores.
    shifted = (
        F.slice(
            "hashes", offset + 1, when(col("width") > offset, num_windows).otherwise(0)
        )
        for offset in range(max(widths, default=1))
    )
    windows = (
        _with_templates(texts)
        .select(
            "text_key",
            explode(
                array(_hash_each_token("template"), _hash_each_token("tokens"))
            ).alias("hashes"),
        )
        .withColumn("width", explode(lit(widths).cast("array<int>")))
        .select(
            "text_key",
            "width",
            posexplode(arrays_zip(*shifted)).alias("start", "window"),
        )
        .select("text_key", "width", "start", xxhash64("window").alias("window_hash"))
    )
    index = item_windows.selectExpr(
        "stack(2, template_hash, token_hash) AS window_hash"
    ).distinct()
    matches = lookup_join(windows, checkpoint(index), ["window_hash"], "inner")
    spans = checkpoint(
        matches.groupBy("text_key").agg(
            collect_set(struct("start", "width")).alias("places")
        )
    )
    candidates = lookup_join(
        texts, spans.select("text_key"), ["text_key"], "inner"
    ).dropDuplicates(["text_key"])
    window_structs = transform(
        "places", lambda span: _window_struct(span["start"], span["width"])
    )
    return checkpoint(
        _with_templates(candidates.join(spans, "text_key")).select(
            "text_key", inline(window_structs)
        )
    )


def _least_constrained_item() -> Column:
    return F.min(
        struct("needed", "repeats", "item_id", "tokens", "item_start", "shape")
    )


def _attribute_matches(matches: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Attribute each match to an ``item``, preferring a verbatim match and then the least constrained item.

    Also add ``rarity``, whose first field is the number of benchmark positions where the match's template occurs.
    """
    item = _least_constrained_item()
    frequency = F.count_distinct("shape", "item_start").alias("places")
    by_template = checkpoint(
        item_windows.groupBy("template_hash").agg(item.alias("alike"), frequency)
    )
    by_tokens = checkpoint(item_windows.groupBy("token_hash").agg(item.alias("same")))
    hashed = matches.withColumns(
        {
            "template_hash": _hash_sequence("template"),
            "token_hash": _hash_sequence("tokens"),
        }
    )
    joined = lookup_join(
        lookup_join(hashed, by_template, ["template_hash"]), by_tokens, ["token_hash"]
    )
    return joined.selectExpr(
        *matches.columns,
        "0L AS alignment",
        "coalesce(same, alike) AS item",
        "same IS NOT NULL AS verbatim",
        "IF(places > 0, struct(places, template_hash, start), NULL) AS rarity",
    )


def _realign_matches(
    matches: DataFrame, ambiguous: DataFrame, item_windows: DataFrame
) -> DataFrame:
    """Realign the matches around each ``ambiguous`` window, identified by ``rarity``, to each benchmark occurrence.

    A passage's source item contains all of its windows, so the correct alignment is among these candidates.
    """
    occurrence_key = ["template_hash", "shape", "item_start"]
    occurrences = checkpoint(
        item_windows.groupBy(*occurrence_key).agg(
            _least_constrained_item().alias("item")
        )
    )
    anchors = ambiguous.select("text_key", "rarity", "rarity.template_hash")
    alignments = checkpoint(
        lookup_join(
            anchors, occurrences.select(*occurrence_key), ["template_hash"], "inner"
        )
        .groupBy("text_key", "shape", expr("rarity.start - item_start AS shift"))
        .agg(F.min("rarity").alias("rarity"))
    )
    # Include the position in the join key to avoid a cross product of a long text's matches and alignments.
    expected = lookup_join(alignments, occurrences, ["shape"], "inner").withColumn(
        "start", expr("item_start + shift")
    )
    aligned = matches.withColumn("template_hash", _hash_sequence("template")).join(
        expected, ["text_key", "start", "template_hash"]
    )
    return aligned.selectExpr(
        *matches.columns,
        "xxhash64(shape, shift) AS alignment",
        "item",
        "tokens = item.tokens AS verbatim",
        "rarity",
    )


def _align_tokens(matches: DataFrame, rules: ContaminationRules) -> DataFrame:
    """Return one row per matched token, with its passage, kind, ``value`` and the item's ``original`` token."""
    tokens = (
        matches.repartition(*ALIGNMENT_KEY)
        .select("*", posexplode("tokens").alias("step", "value"))
        .groupBy(
            *ALIGNMENT_KEY,
            expr("start + step AS position"),
            "value",
            expr("template[step] AS kind"),
        )
        .agg(
            expr(
                "min(struct(NOT verbatim, item.item_id, item.tokens[step] AS original)) AS best"
            ),
            expr("min(item.item_start + step) AS item_position"),
            F.min("item.needed").alias("needed"),
            F.max("verbatim").alias("verbatim"),
            F.min("rarity").alias("rarity"),
        )
    )
    window_spec = Window.partitionBy(*ALIGNMENT_KEY).orderBy("position")
    is_passage_start = (
        col("position") - lag("position").over(window_spec) > rules.max_gap + 1
    )
    flagged = tokens.select(
        "*", "best.item_id", "best.original", is_passage_start.alias("opens")
    )
    return flagged.withColumn("passage", count_if("opens").over(window_spec)).drop(
        "best", "opens"
    )


def _score_passages(matches: DataFrame, rules: ContaminationRules) -> DataFrame:
    """Compute each passage's token counts and slot consistency, and flag whether it is ``contaminated``.

    Each repeat of an original slot value is one consistency check, and each additional replacement for it fails one.
    Each additional original mapped to the same name is also a failed check. A passage with no checks is consistent.
    """

    def count_distinct(kinds: tuple[str, ...], *columns: str) -> Column:
        return size(
            collect_set(when(col("kind").isin(*kinds), struct("item_id", *columns)))
        )

    name_collisions = count_distinct((NAME,), "original", "value") - count_distinct(
        (NAME,), "value"
    )
    checks = (
        count_if(col("kind").isin(*SLOTS))
        - count_distinct(SLOTS, "original")
        + name_collisions
    )
    failures = (
        count_distinct(SLOTS, "original", "value")
        - count_distinct(SLOTS, "original")
        + name_collisions
    )
    passages = _align_tokens(matches, rules).groupBy(*ALIGNMENT_KEY, "passage")
    metrics = passages.agg(
        mode("item_id", deterministic=True).alias("item_id"),
        count("*").alias("matched_tokens"),
        count_if("verbatim").alias("verbatim_tokens"),
        size(collect_set(when(~col("kind").isin(*SLOTS), col("item_position")))).alias(
            "fixed_tokens"
        ),
        F.min("needed").alias("needed"),
        count_if(col("value") != col("original")).alias("changed_slots"),
        (1 - failures / greatest(checks, lit(1))).alias("slot_consistency"),
        F.min("position").alias("position"),
        F.min("rarity").alias("rarity"),
    )
    is_consistent = col("slot_consistency") >= rules.min_consistency
    effective_length = when(is_consistent, col("matched_tokens")).otherwise(
        col("verbatim_tokens")
    )
    return metrics.withColumn("contaminated", effective_length >= col("needed"))


def _select_longest_passages(
    docs: DataFrame, benchmark: DataFrame, rules: ContaminationRules
) -> DataFrame:
    """Return the longest passage for each matched ``text_key``, preferring contaminated passages."""
    item_windows = checkpoint(_build_item_windows(benchmark, rules))
    matches = _find_matching_windows(
        docs.select(xxhash64("text").alias("text_key"), "text"), item_windows
    )
    attributed = checkpoint(_attribute_matches(matches, item_windows))
    is_slot_heavy = _count_fixed_tokens() < rules.min_fixed_tokens
    passages = checkpoint(
        _score_passages(attributed.filter(col("verbatim") | ~is_slot_heavy), rules)
    )
    inconsistent = passages.filter(
        "NOT contaminated AND matched_tokens >= needed"
    ).select("text_key", "rarity")
    # Slot-only windows are picked up through their neighbours, so a plain list of numbers triggers no realignment.
    weak_matches = attributed.filter(
        is_slot_heavy & (_count_fixed_tokens() > 0)
    ).select("text_key", "rarity")
    ambiguous = checkpoint(inconsistent.union(weak_matches))
    if not ambiguous.isEmpty():
        # Grouping matches by item tolerates inserted words, which a fixed-offset alignment does not.
        by_item = attributed.join(ambiguous, "text_key", "left_semi").withColumn(
            "alignment", col("item.shape")
        )
        rescored = _score_passages(
            _realign_matches(matches, ambiguous, item_windows).unionByName(by_item),
            rules,
        )
        passages = passages.union(
            rescored.filter(
                f"contaminated AND fixed_tokens >= {rules.min_fixed_tokens}"
            )
        )
    finding = struct(
        "contaminated", "item_id", "matched_tokens", "changed_slots", "slot_consistency"
    )
    top_finding = min_by(
        finding,
        struct(~col("contaminated"), -col("matched_tokens"), "position", finding),
    )
    return checkpoint(
        passages.groupBy("text_key")
        .agg(top_finding.alias("finding"))
        .select("text_key", "finding.*")
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """For each row of ``docs``, return ``doc_id`` and whether its full text is ``contaminated`` by ``benchmark``.

    ``benchmark`` must have ``item_id`` and ``text``. The output columns ``item_id``, ``matched_tokens``,
    ``changed_slots`` (0 for an exact copy) and ``slot_consistency`` describe the longest contaminated passage, or the
    longest passage if none is contaminated. Ties are broken by earliest passage and smallest item id. If nothing
    matches, the counts are 0 and the other two columns are null.

    Null and empty texts never match on either side, and an empty benchmark flags no documents. The result depends
    only on the text, so null or duplicate ids are safe. Other columns are ignored.
    """
    keys = docs.select("doc_id", xxhash64("text").alias("text_key"))
    results = lookup_join(
        keys, _select_longest_passages(docs, benchmark, rules), ["text_key"]
    ).drop("text_key")
    return results.fillna(
        {"contaminated": False, "matched_tokens": 0, "changed_slots": 0}
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Return the rows that :func:`find_contamination` does not flag, preserving all columns and duplicates."""
    contaminated = (
        _select_longest_passages(docs, benchmark, rules)
        .filter("contaminated")
        .select("text_key", "contaminated")
    )
    keyed_docs = docs.select(
        xxhash64("text").alias("text_key"), struct("*").alias("row")
    )
    return (
        lookup_join(keyed_docs, contaminated, ["text_key"])
        .filter("contaminated IS NULL")
        .select("row.*")
    )
