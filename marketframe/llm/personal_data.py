"""Personal data in texts: fixed patterns, and words that give a protected value away.

Addresses and numbers are found by pattern. Words near them can reveal them as well: a
name that the corpus mentions mostly beside one e-mail address identifies its owner
even once the address is gone. The measure is the information about the value that is still missing when the word
is known, in bits: minus the logarithm of the share of the word's passages that stand
beside the value, taken at the lower end of what few observations allow. It does not
depend on the size of the corpus. With at most ``GENERALISE`` bits missing, a word is
replaced by a general term; with at most ``REMOVE``, it is dropped. One sighting proves nothing, and
copies of a passage, edited ones too, count as one.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketframe.llm.common import read_table, small, stored, text_key

#: Kinds in the order in which spans are listed: a quick test of the text, the pattern, and what a match must meet.
#: A lookbehind starts each pattern at the head of a run, so long runs are read once.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
KINDS = ("email", "ip", "card", "phone")
WORD, REMOVED = "word", "removed"
SPANS = "array<struct<kind:string,start:int,end:int,value:string>>"

#: Words on either side of a value that may reveal it.
REACH = 4
#: Standard errors by which a word's link to a value is taken lower than counted: 95 % sure on one side.
SURE = 1.645
GENERALISE, REMOVE = 1.3, 0.5
#: Different passages that must show a word beside a value.
SIGHTINGS = 2
#: Characters of private use that mark a value's place among the words.
MARK = "\uE000"
#: Elements that a scan of a list gathers before it joins them to the rest.
CHUNK = 256
NOT_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _valid(kind: str) -> Callable[[Column], Column]:
    return lambda span: _valid_match(kind, span["value"])


def _is_kind(kind: str) -> Callable[[Column], Column]:
    return lambda span: span["kind"] == kind


def _valid_match(kind: str, match: Column) -> Column:
    if kind == "ip":
        # Leading zeros go first, so that a part of any length can be compared as a number.
        part = lambda x: F.regexp_replace(x, "^0+(?=[0-9])", "")
        return F.forall(F.split(match, r"\."), lambda x: (F.length(part(x)) <= 3) & (F.lpad(part(x), 3, "0") <= "255"))
    if kind == "card":
        return F.length(_digits(match)).between(13, 19) & F.call_function("luhn_check", _digits(match))
    if kind == "phone":
        return F.length(_digits(match)).between(9, 15)
    return F.lit(True)


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once; inside a lambda a plain expression is worked out for every element."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _scanned(items: Column, kind: str, move: Callable, make: Callable) -> Column:
    """``make(at, x)`` for each element, where ``at`` starts at 0 and moves on by ``move(at, x)``; ``kind`` is the result's type.

    A fold that appends to one list copies it at every step. Here short lists are filled and joined at the end.
    """
    none = F.array().cast(kind)
    def fill(at: Column, chunk: Column) -> Column:
        step = lambda a, x: F.struct(move(a["at"], x).alias("at"), F.concat(a["made"], F.array(make(a["at"], x))).alias("made"))
        return F.aggregate(chunk, F.struct(at.alias("at"), none.alias("made")), step)

    def chunk(done: Column, part: Column) -> Column:
        joined = lambda f: F.struct(f["at"].alias("at"), F.concat(done["made"], F.array(f["made"])).alias("made"))
        return _bound(fill(done["at"], part), joined)

    def parts(whole: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(whole), F.lit(1)), F.lit(CHUNK))
        return F.transform(starts, lambda i: F.slice(whole, i, F.lit(CHUNK)))

    zero = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{kind}>").alias("made"))
    return F.flatten(F.aggregate(_bound(items, parts), zero, chunk, lambda done: done["made"]))


def spans_of(text: Column, kind: str, pattern: Column) -> Column:
    """Matches of ``pattern`` as structs (kind, start, end, value), in code points, from left to right."""
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    between = F.split(text, pattern, -1)
    pieces = F.arrays_zip(found.alias("found"), F.slice(between, F.lit(1), F.size(found)).alias("gap"))
    # Only lengths are carried from match to match.
    sizes = F.transform(pieces, lambda x: F.struct(F.length(x["gap"]).alias("gap"), F.length(x["found"]).alias("own"), x["found"].alias("value")))
    spans = _scanned(
        sizes,
        SPANS,
        lambda at, x: at + x["gap"] + x["own"],
        lambda at, x: F.struct(
            F.lit(kind).alias("kind"), (at + x["gap"]).alias("start"), (at + x["gap"] + x["own"]).alias("end"), x["value"].alias("value")
        ),
    )
    return F.when(F.size(found) > 0, spans).otherwise(F.array().cast(SPANS))


def base_spans(text: Column) -> Column:
    """All valid matches of the fixed patterns, by kind and then by start."""
    likely = {
        "email": F.contains(text, F.lit("@")),
        "ip": text.rlike(r"[0-9]\.[0-9]"),
        "card": text.rlike(r"[0-9](?:[\x20-]?[0-9]){12}"),
        "phone": text.rlike(r"\+[0-9]"),
    }
    patterns = dict(zip(KINDS, (EMAIL, IP, CARD, PHONE)))
    none = F.array().cast(SPANS)
    found = [
        F.when(likely[k], F.filter(spans_of(text, k, F.lit(patterns[k])), _valid(k))).otherwise(none)
        for k in KINDS
    ]
    return F.concat(*found)


def _at_least(together: Column, n: Column) -> Column:
    """Lower end of Wilson's interval for the share ``together`` / ``n``, which few observations pull down."""
    p, z = together / n, SURE**2 / n
    return (p + z / 2 - SURE * F.sqrt(p * (1 - p) / n + z / (4 * n))) / (1 + z)


def _replaced(text: Column, spans: Column, by: Callable[[Column], Column]) -> Column:
    """The text with ``by(span)`` in place of every span; a span that starts inside an earlier one goes with it."""
    # With four bytes for each code point, a part is found without reading what precedes it.
    part = lambda wide, start, end: F.decode(F.substring(wide, 4 * start + 1, 4 * (end - start)), "UTF-32")
    ordered = F.sort_array(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s.alias("span"))))

    def joined(wide: Column) -> Column:
        piece = lambda at, s: F.when(s["start"] < at, "").otherwise(F.concat(part(wide, at, s["start"]), by(s["span"])))
        pieces = _scanned(ordered, "array<string>", lambda at, s: F.greatest(at, s["end"]), piece)
        tail = part(wide, F.array_max(F.transform(spans, lambda s: s["end"])), F.length(text))
        return F.concat(F.array_join(pieces, ""), tail)

    return F.when(F.size(spans) > 0, _bound(F.encode(text, "UTF-32"), joined)).otherwise(text)


def _token(value: Column) -> Column:
    """A word that stands for a protected value."""
    return F.concat(F.lit(MARK), F.lower(F.hex(F.xxhash64(value))))


def _contexts(found: DataFrame) -> DataFrame:
    """(value, near) for every value in the texts of ``found``: its token, and up to ``REACH`` words on either side in order."""
    clean = F.translate("text", MARK, " ")
    marked = _replaced(clean, F.col("spans"), lambda s: F.concat(F.lit(" "), _token(s["value"]), F.lit(" ")))
    words = F.split(F.lower(marked), NOT_WORD)
    rows = found.select(F.array_remove(words, "").alias("w"))
    places = F.filter(F.transform("w", lambda x, i: F.when(F.startswith(x, F.lit(MARK)), i)), lambda i: i.isNotNull())
    near = lambda i: F.concat(F.slice("w", F.greatest(i - REACH, F.lit(0)) + 1, F.least(i, F.lit(REACH))), F.slice("w", i + 2, F.lit(REACH)))
    return rows.select(F.inline(F.transform(places, lambda i: F.struct(F.get("w", i).alias("value"), near(i).alias("near")))))


def _passages(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """(word, passage) for each place of a word of ``wanted``; a passage is the word with ``REACH`` words on either side, as a hash."""
    # A name inside an address is no mention of it elsewhere.
    text = F.when(F.contains("text", F.lit("@")), F.regexp_replace("text", EMAIL, " ")).otherwise(F.col("text"))
    words = F.array_remove(F.split(F.lower(text), NOT_WORD), "")
    padded = docs.where("text is not null").select(F.concat(F.array_repeat(F.lit(""), REACH), words).alias("w"))
    names = [f"w{k}" for k in range(2 * REACH + 1)]
    shifted = [F.slice("w", k + 1, F.size("w")).alias(n) for k, n in enumerate(names)]
    around = padded.select(F.inline(F.arrays_zip(*shifted)).alias(*names)).withColumnRenamed(names[REACH], "word")
    return around.join(small(wanted), "word").select("word", F.xxhash64(*around.columns).alias("passage"))


def _missing_bits(together: Column, n_word: Column) -> Column:
    return -F.log2(_at_least(together, F.greatest(n_word, together)))


def _rare(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """The words of ``pairs`` that may reveal a value at all.

    Each passage of a word sets one of 256 bits, so the bits that are set are no more than its different
    passages. They are joined before the shuffle, which leaves the common words out of the exact count.
    """
    one, passage = F.lit(1).cast("long"), F.col("passage")
    bit = F.call_function("shiftleft", one, F.shiftright(passage, 2).bitwiseAND(F.lit(63)).cast("int"))
    parts = [F.bit_count(F.bit_or(F.when(F.pmod(passage, F.lit(4)) == k, bit).otherwise(F.lit(0).cast("long")))) for k in range(4)]
    least = _passages(docs, pairs.select("word").distinct()).groupBy("word").agg(reduce(lambda a, b: a + b, parts).alias("least"))
    most = pairs.groupBy("word").agg(F.max("together").alias("most"))
    return least.join(most, "word").where(_missing_bits(F.col("most"), F.col("least")) <= GENERALISE).select("word")


def _sightings(near: DataFrame) -> DataFrame:
    """(value, word, seen): beside how many passages of a value a word stands, with edited copies of a passage counted once.

    Two passages of a word are copies if they share more than ``REACH`` words, that one included. Each is named after all
    sets of that many words that it holds, and for the words of a set only the first passage that holds it counts, so no two
    passages are compared. What a passage shares with those of other words takes nothing from its own. A passage of
    fewer words is a copy if it is a stretch of a longer one.
    """
    words = near.select("value", "near", F.xxhash64("near").alias("id"), F.array_sort(F.array_distinct("near")).alias("w"))
    whole, brief = words.where(F.size("w") > REACH), words.where(F.size("w") <= REACH)
    sets = [
        F.when(F.size("w") > places[-1], F.array(*[F.get("w", F.lit(i)) for i in places]))
        for places in combinations(range(2 * REACH), REACH + 1)
    ]
    named = whole.select("value", "id", F.explode(F.array_compact(F.array(*sets))).alias("part"))
    first = named.groupBy("value", "part").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1")
    later = named.join(first, ["value", "part"]).where("id > first")
    copies = later.select("value", "id", F.explode("part").alias("word")).distinct()
    own = whole.select("value", "id", F.explode("w").alias("word")).join(copies, ["value", "id", "word"], "left_anti")
    stretches = [
        F.when(F.size("near") >= start + n, F.slice("near", start + 1, n))
        for n in range(1, REACH + 1)
        for start in range(2 * REACH - n + 1)
    ]
    held = whole.join(brief.select("value").distinct(), "value", "left_semi")
    held = held.select("value", F.explode(F.array_compact(F.array(*stretches))).alias("near"))
    apart = brief.join(held, ["value", "near"], "left_anti").select("value", "id", F.explode("w").alias("word"))
    return own.unionByName(apart).groupBy("value", "word").agg(F.count("*").alias("seen"))


def revealing_words(docs: DataFrame, found: DataFrame) -> DataFrame:
    """(value, word, bits): words that leave at most ``GENERALISE`` bits of a protected value unknown.

    ``found`` has ``text`` and ``spans`` of the documents with personal data; ``value`` is the value's token. A
    word must stand beside the value in ``SIGHTINGS`` different passages. In edited copies of one passage
    all words recur together, so where more than ``REACH`` words come about as often, copies are found and counted once.
    """
    near = stored(_contexts(found).distinct())
    each = near.select("value", F.explode(F.array_distinct("near")).alias("word")).where(~F.startswith("word", F.lit(MARK)))
    pairs = each.groupBy("value", "word").agg(F.count("*").alias("together")).where(F.col("together") >= SIGHTINGS)
    # Words that come at least three quarters as often: log2(4/3) is 0.415.
    doublings = Window.partitionBy("value").orderBy(F.floor(1000 * F.log2("together")).cast("long"))
    crowd = F.count("*").over(doublings.rangeBetween(-416, Window.unboundedFollowing))
    pairs = stored(pairs.withColumn("crowd", crowd))
    crowded = pairs.where(F.col("crowd") > REACH)
    seen = _sightings(near.join(crowded.select("value").distinct(), "value", "left_semi")).where(F.col("seen") >= SIGHTINGS)
    apart = crowded.join(seen, ["value", "word"], "left_semi")
    pairs = stored(pairs.where(F.col("crowd") <= REACH).unionByName(apart).drop("crowd"))
    none = pairs.limit(0).select("value", "word", F.lit(0.0).alias("bits"))
    if pairs.isEmpty():
        return none
    rare = stored(_rare(docs, pairs))
    if rare.isEmpty():
        return none
    counts = _passages(docs, rare).distinct().groupBy("word").agg(F.count("*").alias("n_word"))
    shared = pairs.join(small(stored(counts)), "word")
    bits = _missing_bits(F.col("together"), F.col("n_word"))
    return shared.select("value", "word", bits.alias("bits")).where(F.col("bits") <= GENERALISE)


def personal_data(docs: DataFrame) -> DataFrame:
    """Find personal data in every text.

    ``docs`` needs ``doc_id`` and ``text``; other columns stay in the result, but for
    any named like the two new ones. Adds ``base``
    (spans of the fixed patterns) and ``spans`` (these and the revealing words), arrays of
    (kind, start, end, value) with ends exclusive, in code points, by kind and then by start. Null and empty texts
    have none. Every row is judged by its own text.
    """
    text = F.coalesce("text", F.lit(""))
    kept = docs.withColumn("base", base_spans(text))
    key = text_key(F.col("text"))
    with_data = kept.where(F.size("base") > 0).select("doc_id", key.alias("_key"), "text", F.col("base").alias("spans"))
    with_data = stored(with_data)
    told = stored(revealing_words(docs, with_data))
    owners = with_data.select("doc_id", "_key", F.explode(F.transform("spans", lambda s: _token(s["value"]))).alias("value"))
    words = owners.distinct().join(small(told), "value").groupBy("doc_id", "_key").agg(
        F.sort_array(F.collect_set("word")).alias("_told"),
        F.collect_set(F.when(F.col("bits") <= REMOVE, F.col("word"))).alias("_gone"),
    )
    marked = kept.withColumn("_key", key).join(small(stored(words)), ["doc_id", "_key"], "left")
    # Told words are letters and digits only, so they need no escape in a pattern.
    pattern = F.concat(F.lit(r"(?iu)(?<![\p{L}\p{N}])(?:"), F.array_join("_told", "|"), F.lit(r")(?![\p{L}\p{N}])"))
    extra = F.when(F.col("_told").isNotNull(), spans_of(text, WORD, pattern))
    extra = F.transform(
        extra,
        lambda s: F.struct(
            F.when(F.array_contains("_gone", F.lower(s["value"])), REMOVED).otherwise(WORD).alias("kind"),
            s["start"].alias("start"),
            s["end"].alias("end"),
            s["value"].alias("value"),
        ),
    )
    # A word inside an address or number goes with it.
    extra = F.filter(extra, lambda s: ~F.exists("base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
    by_kind = (F.coalesce(F.filter("_extra", _is_kind(k)), F.array().cast(SPANS)) for k in (WORD, REMOVED))
    marked = marked.withColumn("_extra", extra)
    return marked.withColumn("spans", F.concat("base", *by_kind)).drop("_key", "_told", "_gone", "_extra")


def sanitised(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in brackets, or by nothing for removed words."""
    return _replaced(text, spans, lambda s: F.when(s["kind"] == REMOVED, "").otherwise(F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]"))))


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count and list the personal data in every document."""
    found = personal_data(read_table(spark, folder, "documents").select("doc_id", "text"))
    counts = [F.size(F.filter("base", _is_kind(k))).cast("long").alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(F.col("base")), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
