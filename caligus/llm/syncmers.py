"""Document fingerprints from closed syncmers, in SQL functions only.

Words are hashed, and every run of ``K`` words whose smallest word hash comes first or last in it
is an anchor. Whether a run is an anchor depends on nothing outside it, so a shared passage has the
same anchors in every document, at positions that differ by a constant. About two of ``K`` runs are anchors,
evenly along the text, and a fingerprint holds them all. Two fingerprints are alike as far as
anchors match whose neighbours match at the same distance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

K = 5
#: A packed anchor is its hash, without the low bits, and its word position in those bits.
POSITION_BITS = 28
SHIFT_BITS = POSITION_BITS + 2
#: Documents of neighbouring ids that are handled together, about.
RANGE_ROWS = 5_000


def bind(value: str, name: str, body: str) -> str:
    """SQL that evaluates ``value`` once and uses it as ``name`` in ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def anchors(text: str, k: int = K) -> Column:
    """Packed anchors of a text column, in the order of the text.

    A text without anchors, such as one of fewer than ``k`` words, is itself the only anchor.
    """
    at = [f"h[i + {j}]" for j in range(k)]
    inner = f"least({', '.join(at[1:-1])})" if k > 3 else at[1]
    mask = -(1 << POSITION_BITS)
    run = f"if(least({at[0]}, {at[-1]}) <= {inner}, (xxhash64({', '.join(at)}) & {mask}L) | i, null)"
    some = f"filter(transform(sequence(0, size(h) - {k}), i -> {run}), x -> x is not null)"
    whole = f"array(xxhash64(coalesce({text}, '')) & {mask}L)"
    hashes = f"transform(split(trim({text}), '\\\\s+'), w -> xxhash64(w))"
    some = f"if(size(h) >= {k}, {some}, cast(array() as array<bigint>))"
    return F.expr(bind(bind(hashes, "h", some), "s", f"if(size(s) > 0, s, {whole})"))


def positions(packed: str) -> str:
    return f"transform({packed}, x -> cast(x & {(1 << POSITION_BITS) - 1}L as int))"


def fingerprint(packed: str) -> Column:
    """The anchors' hashes in the order of the text, as one string of nine hex digits each."""
    return F.expr(f"lower(array_join(transform({packed}, x -> substring(lpad(hex(x), 16, '0'), 1, 9)), ''))")


def matches(left: str, right: str) -> str:
    """SQL for the anchors of ``left`` that ``right`` has too, in the order of the text.

    Both are sorted together by hash and position; where one of the left comes right before one of the right
    with the same hash, the two match. So anchors that repeat within a text pair up in turn. A match is packed:
    its position in ``left`` above SHIFT_BITS, and below how much further on it is in ``right``, plus half their range.
    """
    tagged = lambda packed, side: f"transform({packed}, x -> shiftleft(x, 1) | {side})"
    at = lambda x: f"(shiftright({x}, 1) & {(1 << POSITION_BITS) - 1}L)"
    pair = f"i + 1 < size(m) and x & 1 = 0 and m[i + 1] & 1 = 1 and shiftright(x, {POSITION_BITS + 1}) = shiftright(m[i + 1], {POSITION_BITS + 1})"
    match = f"shiftleft({at('x')}, {SHIFT_BITS}) | ({at('m[i + 1]')} - {at('x')} + {1 << SHIFT_BITS - 1}L)"
    both = f"array_sort(concat({tagged(left, '0L')}, {tagged(right, '1L')}))"
    return bind(both, "m", f"array_sort(filter(transform(m, (x, i) -> if({pair}, {match}, null)), x -> x is not null))")


def likeness(left: str, right: str) -> Column:
    """Share of the anchors of two texts that match in line with a neighbouring match, from 0 to 1."""
    shift = lambda x: f"({x} & {(1 << SHIFT_BITS) - 1}L)"
    steady = f"size(p) = 1 or (i > 0 and {shift('p[i - 1]')} = {shift('x')}) or (i + 1 < size(p) and {shift('p[i + 1]')} = {shift('x')})"
    share = f"2 * size(filter(p, (x, i) -> {steady})) / (size({left}) + size({right}))"
    return F.expr(f"if({left} = {right}, 1.0D, {bind(matches(left, right), 'p', share)})").cast("double")


def next_texts(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) with ``next``, the text of the next row by descending doc_id.

    After the last document comes the first. Rows without a doc_id come last; equal ids are in the
    order of their texts. Rows are dealt out by ranges of ids with about as many rows each, whatever gaps the ids
    have, and only the first document of each range crosses from one range to another.
    """
    count = docs.agg(F.count("*")).first()[0]
    number = max(1, -(-count // RANGE_ROWS))
    shares = [i / number for i in range(1, number)] or [0.5]
    borders = docs.agg(F.percentile_approx("doc_id", shares, 10 * number)).first()[0] or []
    borders = F.array(*(F.lit(b).cast("long") for b in sorted(set(borders))))
    docs = docs.withColumn("range", F.when(F.col("doc_id").isNull(), -1).otherwise(F.size(F.filter(borders, lambda b: b < F.col("doc_id")))))
    firsts = docs.groupBy("range").agg(F.min_by(F.struct("text"), F.struct(-F.col("doc_id"), "text")).alias("first"))
    order = Window.orderBy(F.desc("range"))  # one row for each range
    around = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    firsts = firsts.select("range", F.coalesce(F.lead("first").over(order), F.first("first").over(around)).alias("first"))
    following = F.lead(F.struct("text")).over(Window.partitionBy("range").orderBy(F.desc_nulls_last("doc_id"), "text"))
    return docs.withColumn("next", following).join(firsts, "range").withColumn("next", F.coalesce("next", "first")["text"]).drop("range", "first")


def edit_and_compare(docs: DataFrame) -> DataFrame:
    """Fingerprints of all ``docs`` (doc_id, text) and of edited copies, and how alike they are.

    The copy has its last third (floor(n_chars / 3) code points) replaced by as many, or all, from the
    start of the next document. Null texts are empty. ``near_edited`` is the likeness to the copy,
    ``near_next`` that to the next document, ``positions`` where the fingerprint's anchors start.
    """
    whole = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    third = F.floor(F.length("text") / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - third), F.substring("next", F.lit(1), third))
    pairs = next_texts(whole).select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2(edited, 256).alias("edited_sha256"), anchors("text").alias("anchors"),
        anchors("next").alias("next_anchors"), edited.alias("edited")).withColumn("edited_anchors", anchors("edited"))
    return pairs.select(
        "doc_id", "n_chars", "edited_sha256", fingerprint("anchors").alias("fingerprint"),
        fingerprint("edited_anchors").alias("edited_fingerprint"), likeness("anchors", "edited_anchors").alias("near_edited"),
        likeness("anchors", "next_anchors").alias("near_next"), F.expr(positions("anchors")).alias("positions"))
