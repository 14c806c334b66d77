"""Detect benchmark items in documents, even when their numbers, names or units were changed.

Both sides are converted to templates that replace these tokens with typed slots. Sliding windows
over the templates are joined on their hashes, and matches with the same relative offset form an
alignment. An alignment counts only if its slot values are consistent: equal values in the item
map to equal values in the document, and distinct values to distinct values.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    arrays_zip,
    bit_or,
    bool_or,
    broadcast,
    collect_list,
    collect_set,
    count,
    count_if,
    exists,
    explode,
    expr,
    flatten,
    get,
    inline,
    least,
    lit,
    posexplode,
    regexp_extract_all,
    replace,
    size,
    struct,
    transform,
    upper,
    when,
    xxhash64,
)

from provider_atlas import scratch
from provider_atlas.llm.frames import (
    index_range,
    let,
    deduplicate_by_id,
    stage,
    sanitize_text,
)
from provider_atlas.operators.lookup import Lookup

MAX_BROADCAST_WINDOWS = 4_000_000

# Slot placeholders. Templates represent any other token by the hash of its lowercase form.
SLOTS = NUMBER, NAME, UNIT = [1, 2, 3]

_NUMBER_START = r"-?[$€£¥]?\.?[0-9]"
_OPERAND_START = rf"(?:{_NUMBER_START}|[(√]|\p{{L}}(?!\p{{L}}))"
_OPERAND_END = r"(?:[0-9)%°]|(?<!\p{L})\p{L})"
# Arithmetic operators. Those that double as hyphens, bullets or markup match only among operands.
SIGN = (
    r"(?:[+=^±≤≥≠√](?<![+=]{2})(?![+=])|[-*/<>](?:"
    rf"(?<={_OPERAND_END}.)(?={_OPERAND_START})"
    rf"|(?<={_OPERAND_END}\h{{1,4}}.)(?=\s+{_OPERAND_START})"
    rf"|(?<=\p{{L}}\h{{1,4}}.)(?=\s+{_NUMBER_START})))"
)
PLAIN_SIGNS = {"×": "*", "÷": "/", "−": "-", "–": "-"}
TOKEN = r"[\p{L}\p{M}]+|[0-9]+(?:[.,:/][0-9]+){0,6}|[%$€£¥°]"
TOKEN_OR_SIGN = f"{TOKEN}|{SIGN}"

# Spelled-out numbers.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()
# Units of money, length, mass, volume, time, speed and proportion.
UNITS = """
    $ € £ ¥ dollar dollars cent cents euro euros yen
    mm cm m km meter meters metre metres centimeter centimeters centimetre centimetres
    kilometer kilometers kilometre kilometres inch inches foot feet ft yard yards mile miles
    mg g kg gram grams kilogram kilograms ounce ounces oz pound pounds lb lbs ton tons
    ml liter liters litre litres gallon gallons cup cups pint pints
    second seconds minute minutes hour hours day days week weeks month months year years
    mph kph % percent ° degree degrees
""".split()
# Common sentence-initial words that are not treated as names when capitalised.
SENTENCE_OPENERS = """
    a after all an and are as at be before but by calculate can did do does each every find for
    from given he her his how if in is it its of on she so suppose that the their then there these
    they this to was we what when where which while who why with you
""".split()


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 8,
    min_tokens: int = 13,
    min_coverage: float = 0.8,
    min_consistency: float = 0.75,
    min_item_tokens: int = 5,
) -> DataFrame:
    """Return one row per document (`doc_id`, `text`) and item (`item_id`, `text`) it contains.

    A document contains an item if consistent alignments cover at least `min_tokens` of the item's
    tokens, or a `min_coverage` fraction of them. An alignment's consistency is 1 if it maps the
    item's slot values one-to-one to the document's, and decreases with each conflicting mapping.
    The output columns are `doc_id`, `item_id`, `matched_tokens`, `item_tokens` and
    `reparameterised`, which is true if any slot value differs.

    Matching ignores case and punctuation. Null texts, empty texts and items shorter than
    `min_item_tokens` never match; other items shorter than `window` must match in full. Item IDs
    may be duplicated or null. Documents with a null ID are dropped, and the rest are deduplicated
    by ID. Other columns are ignored.

    Arithmetic operators count as literal tokens. Slots with no surrounding literal tokens could
    come from any table or list, so they match only if their values equal the item's.
    """
    items = benchmark.select("item_id", sanitize_text().alias("text")).withColumn(
        "item", xxhash64("item_id", "text")
    )
    # Also tokenize without operators, since a copy stripped of punctuation loses them too.
    templates = (
        _tokenize(items, TOKEN_OR_SIGN, "item_id", "item")
        .union(_tokenize(items, TOKEN, "item_id", "item"))
        .withColumn("item_tokens", size("values"))
        .filter(F.col("item_tokens") >= min_item_tokens)
        .withColumn("width", least("item_tokens", lit(window)))
    )
    index, (window_count, slot_only_count, widths) = scratch.materialize_with_metrics(
        stage,
        _with_join_key(_explode_windows(templates))
        .distinct()
        .withColumnsRenamed({"at": "item_at", "values": "asked"}),
        count("*"),
        count_if(_is_slot_only()),
        bit_or(expr("shiftleft(1L, width)")),
    )
    widths = [width for width in range(window + 1) if (widths or 0) >> width & 1] or [
        window
    ]

    texts = deduplicate_by_id(docs.select("doc_id", "text")).withColumn(
        "text", sanitize_text()
    )
    tokenized = _tokenize(texts, TOKEN_OR_SIGN, "doc_id")
    probes = _explode_windows(tokenized.withColumn("width", explode(lit(widths))))
    # Probes are always joined on `hash`, so this semi join cannot drop a potential match.
    if window_count <= MAX_BROADCAST_WINDOWS:
        probes = stage(probes.join(broadcast(index.select("hash")), "hash", "semi"))
    keyed_probes = _with_join_key(probes).select(
        "doc_id", "at", "hash", "key", "values"
    )
    matches = Lookup.of(index, "hash", "key").attach(keyed_probes, "inner")
    if slot_only_count:
        matches = _add_slot_only_windows(stage(matches), index, probes)
    return (
        _compute_consistent_coverage(matches, min_consistency)
        .filter(f"matched_tokens >= least({min_tokens}, {min_coverage} * item_tokens)")
        .groupBy("doc_id", "item_id", "item")
        .agg(
            F.max(struct("matched_tokens", "item_tokens", "reparameterised")).alias(
                "best"
            )
        )
        .select("doc_id", "item_id", "best.*")
    )


def _tokenize(df: DataFrame, pattern: str, *keep_cols: str) -> DataFrame:
    """Tokenize each `text` into lowercase `values` and a `template`.

    Capitalisation identifies names only in normally cased text, so a text with detected names
    gets a second row whose template treats them as ordinary words.
    """

    def encode_token(lower: Column) -> Column:
        return (
            when(lower.between("0", ":") | lower.isin(NUMBER_WORDS), NUMBER)
            .when(lower.isin(UNITS), UNIT)
            .otherwise(xxhash64(lower))
        )

    def build_templates(tokens: Column) -> Column:
        def build_variants(values: Column, caseless: Column) -> Column:
            def mask_name(code: Column, position: Column) -> Column:
                token = get(tokens, position)
                lower = get(values, position)
                is_capitalised = (token != lower) & (token != upper(token))
                is_name = (
                    is_capitalised & ~lower.isin(SENTENCE_OPENERS) & ~code.isin(SLOTS)
                )
                return when(is_name, NAME).otherwise(code)

            templates = array_distinct(array(transform(caseless, mask_name), caseless))
            return struct(values.alias("values"), templates.alias("templates"))

        return let(
            transform(tokens, lambda token: F.lower(token)),
            lambda values: let(
                transform(values, encode_token), partial(build_variants, values)
            ),
        )

    text = F.col("text")
    for sign, ascii_sign in PLAIN_SIGNS.items():
        text = replace(text, lit(sign), lit(ascii_sign))
    tokens = regexp_extract_all(text, lit(pattern), 0)
    tokenized = df.select(*keep_cols, inline(transform(array(tokens), build_templates)))
    return tokenized.select(
        *keep_cols, "values", explode("templates").alias("template")
    )


def _explode_windows(df: DataFrame) -> DataFrame:
    """Emit one row per sliding window of `width` tokens, with its offset `at` and template `hash`.

    This runs once per corpus token, so it must stay small enough for the JVM to compile.
    """
    offsets = index_range(size("template") - F.col("width") + 1)
    slices = {
        col: F.slice(col, F.col("at") + 1, F.col("width"))
        for col in ("values", "template")
    }
    windows = df.withColumn("at", explode(offsets)).withColumns(slices)
    return windows.withColumn("hash", xxhash64("template"))


def _is_slot_only() -> Column:
    """Check whether a window contains only slots, with no literal words or operators."""
    return (array_min("template") >= min(SLOTS)) & (array_max("template") <= max(SLOTS))


def _with_join_key(windows: DataFrame) -> DataFrame:
    """Add the join `key`, keying slot-only windows by value to avoid matching any table or list."""
    key = when(_is_slot_only(), xxhash64("values")).otherwise(F.col("hash"))
    return windows.withColumn("key", key)


def _add_slot_only_windows(
    matches: DataFrame, index: DataFrame, probes: DataFrame
) -> DataFrame:
    """Add slot-only windows whose templates align with an existing match, regardless of value."""
    shift = (F.col("at") - F.col("item_at")).alias("shift")
    alignments = matches.select("doc_id", "item", "item_tokens", shift).distinct()
    slot_only_probes = probes.filter(_is_slot_only()).select(
        "doc_id", "at", "hash", "values"
    )
    aligned_windows = (
        Lookup.of(index.filter(_is_slot_only()), "item", "item_tokens")
        .attach(alignments, "inner")
        .withColumn("at", F.col("item_at") + F.col("shift"))
        .join(slot_only_probes, ["doc_id", "at", "hash"])
    )
    return matches.unionByName(aligned_windows.drop("shift"))


def _compute_consistent_coverage(
    matches: DataFrame, min_consistency: float
) -> DataFrame:
    """Count the item tokens covered by consistent alignments for each document-item pair."""
    pair_cols = ["doc_id", "item_id", "item", "item_tokens"]
    tokens = matches.select(
        *pair_cols,
        "item_at",
        (F.col("at") - F.col("item_at")).alias("shift"),
        posexplode(arrays_zip("template", "asked", "values")).alias("step", "token"),
    )
    binding = when(
        F.col("token.template").isin(SLOTS), struct("token.asked", "token.values")
    )
    alignments = tokens.groupBy(*pair_cols, "shift").agg(
        collect_set(F.col("item_at") + F.col("step")).alias("covered"),
        collect_set(binding).alias("fillings"),
    )
    distinct_counts = [
        size(array_distinct(f"fillings.{side}")) for side in ("asked", "values")
    ]
    is_changed = exists("fillings", lambda slot: slot["asked"] != slot["values"])
    return (
        alignments.filter(least(*distinct_counts) >= min_consistency * size("fillings"))
        .groupBy(*pair_cols)
        .agg(
            size(array_distinct(flatten(collect_list("covered")))).alias(
                "matched_tokens"
            ),
            bool_or(is_changed).alias("reparameterised"),
        )
    )
