"""Licences of files: their own notices, and what they inherit from licence files above them.

Licence files and the comments that open a file are compared as a whole with full licence texts, and
every sentence with short notices and titles, by the cosine of TF-IDF vectors. A file without a
notice of its own takes the licence of the nearest directory, from its own upwards, that has a
recognised licence file. SQL functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from caligus.llm.licence_texts import FULL_TEXTS, NOTICES
from caligus.session import cut_lineage

#: LICENSE, COPYING.LESSER, LICENSE-MIT.txt and the like, but no program such as licenses.py.
LICENCE_FILE = r"(?i)(^|/)(un)?(licen[cs]es?|copying|notice)([-_][^/.]*(\.\d+)*)?(\.(txt|md|rst|html?|lesser|apache|bsd|gpl|isc|mit))?$"
#: The start of the first line that has text but no comment mark.
FIRST_CODE = r"(?m)^[ \t]*(?!#|//|/\*|\*|--|;|%)[^\s]"
SENTENCE_END = r"(?<=[.!?])\s+(?!\d)"
BLANK_LINE = r"\n[^\p{L}\p{N}\n]*\n"


def tokens(text: str | Column) -> Column:
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def sentences(files: DataFrame) -> DataFrame:
    """Rows (path, notice): sentences within a line, and those that run on over wrapped lines."""
    ends = (SENTENCE_END + r"|[\r\n]+", SENTENCE_END + "|" + BLANK_LINE)
    return files.select("path", F.explode(F.array_union(*(F.split("text", end) for end in ends))).alias("notice"))


def whole_texts(files: DataFrame) -> DataFrame:
    """Rows (path, notice): whole licence files, and the comments that other files open with."""
    code = F.regexp_instr("text", F.lit(FIRST_CODE))
    text = F.when(F.col("path").rlike(LICENCE_FILE) | (code == 0), F.col("text")).otherwise(F.col("text").substr(F.lit(1), code - 1))
    return files.select("path", text.alias("notice")).where("notice <> ''")


def damped(n: Column) -> Column:
    """Weight of a word by how often a text has it."""
    return 1 + F.log(n)


def template_weights(files: DataFrame, templates: DataFrame) -> DataFrame:
    """Rows (whole, template, license, token, idf, weight, norm); document frequencies are over all files."""
    words = templates.select("whole", F.xxhash64("notice").alias("template"), "license", F.explode(tokens("notice")).alias("token"))
    words = words.groupBy("whole", "template", "license", "token").agg(F.count("*").alias("n"))
    vocabulary = F.array(*(F.lit(r.token) for r in words.select("token").distinct().orderBy("token").collect()))  # of the templates alone
    used = files.select(F.explode(F.array_intersect(tokens("text"), vocabulary)).alias("token")).groupBy("token").agg(F.count("*").alias("df"))
    total = files.agg(F.count("*").alias("files"))
    idf = F.log(1 + F.col("files") / (1 + F.coalesce("df", F.lit(0))))
    weights = words.join(used, "token", "left").join(F.broadcast(total)).withColumn("idf", F.greatest(idf, F.lit(1e-9)))  # total is one row
    weights = weights.withColumn("weight", damped(F.col("n")) * F.col("idf"))
    norm = F.sqrt(F.sum(F.col("weight") * F.col("weight")).over(Window.partitionBy("template")))
    return weights.select("whole", "template", "license", "token", "idf", "weight", norm.alias("norm"))


def telling_tokens(weights: list, threshold: float) -> list[str]:
    """Tokens of which a sentence needs at least one to reach the threshold with any template.

    A template's lightest tokens together can't reach it, so the others are enough to look for.
    """
    found, rest = set(), {}
    for row in sorted(weights, key=lambda r: (r.weight, r.token)):
        rest[row.template] = rest.get(row.template, 0.0) + (row.weight / row.norm) ** 2
        if rest[row.template] >= threshold ** 2 * 0.999:
            found.add(row.token)
    return sorted(found)


def best_matches(texts: DataFrame, known: list[Row], threshold: float) -> DataFrame:
    """Rows (path, score, license, notice): the template each of ``texts`` (path, notice) is most like, if like enough."""
    spark = texts.sparkSession
    telling = telling_tokens(known, threshold)
    if not telling:
        return spark.createDataFrame([], "path string, score double, license string, notice string")
    weights = spark.createDataFrame(known)
    usual = sum(r.idf for r in known) / len(known)
    texts = texts.where(F.arrays_overlap(tokens("notice"), F.array(*map(F.lit, telling)))).withColumn("key", F.md5("notice"))
    texts = cut_lineage(texts, "possible-notices")
    words = texts.dropDuplicates(["key"]).select("key", F.explode(tokens("notice")).alias("token"))
    words = words.groupBy("key", "token").agg(F.count("*").alias("n"))
    idf = weights.select("token", "idf").distinct()
    words = words.join(idf, "token", "left").withColumn("own", damped(F.col("n")) * F.coalesce("idf", F.lit(usual)))
    sizes = words.groupBy("key").agg(F.sqrt(F.sum(F.col("own") * F.col("own"))).alias("size"))
    shared = words.join(weights.drop("idf"), "token").groupBy("key", "template", "license").agg(
        F.sum(F.col("own") * F.col("weight") / F.col("norm")).alias("dot"))
    scored = shared.join(sizes, "key").withColumn("score", F.round(F.col("dot") / F.col("size"), 9)).where(F.col("score") >= threshold)
    best = scored.groupBy("key").agg(F.max(F.struct("score", "license")).alias("best")).select("key", "best.*")
    return texts.join(best, "key").select("path", "score", "license", "notice")


def own_licences(files: DataFrame, templates: DataFrame, threshold: float, whole_threshold: float) -> DataFrame:
    """Rows (path, license, score, notice) of files with a notice; a match of the whole text counts before one of a sentence."""
    known = template_weights(files, templates).collect()  # as many rows as the templates have words
    whole = best_matches(whole_texts(files), [r for r in known if r.whole], whole_threshold)
    short = best_matches(sentences(files), [r for r in known if not r.whole], threshold)
    found = whole.withColumn("whole", F.lit(True)).unionByName(short.withColumn("whole", F.lit(False)))
    best = found.groupBy("path").agg(F.max(F.struct("whole", "score", "license", "notice")).alias("best"))
    return best.select("path", "best.license", "best.score", "best.notice")


def nearest_licences(files: DataFrame, own: DataFrame) -> DataFrame:
    """Rows (folder, inherited, licence_file): for each folder of files the nearest licence file at or above it."""
    folder = F.regexp_extract("path", r"^(.*/)?[^/]*$", 1)
    above = own.where(F.col("path").rlike(LICENCE_FILE)).groupBy(folder.alias("above")).agg(
        F.max(F.struct("score", "license", "path")).alias("best"))
    folders = files.select(folder.alias("folder")).where("folder is not null").distinct()
    up = folders.select("folder", F.posexplode(F.expr(
        "transform(sequence(0, size(filter(split(folder, '/'), (p, i) -> i > 0))), n -> substring_index(folder, '/', n) || if(n > 0, '/', ''))"))
        .alias("depth", "above"))
    near = up.join(above, "above").groupBy("folder").agg(F.max_by("best", "depth").alias("best"))
    return near.select("folder", F.col("best.license").alias("inherited"), F.col("best.path").alias("licence_file"))


def scan_licences(files: DataFrame, threshold: float = 0.7, whole_threshold: float = 0.85, templates: DataFrame | None = None) -> DataFrame:
    """``files`` (path, text, more) without text, with license, score, notice and licence_file.

    ``license`` is null where neither the file nor a folder above it has one; ``licence_file`` is set
    only for inherited ones. Null texts have no notice, and files without a path inherit nothing.
    Rows of the same path count as one file that has all their notices. ``templates`` (license, notice,
    whole) replace the built-in ones; whole ones are compared with whole texts. Other columns keep their names.
    """
    spark = files.sparkSession
    if templates is None:
        rows = [(*t, True) for t in FULL_TEXTS] + [(*t, False) for t in NOTICES]
        templates = spark.createDataFrame(rows, "license string, notice string, whole boolean")
    rest = [c for c in files.columns if c not in ("text", "license", "score", "notice", "licence_file")]
    own = cut_lineage(own_licences(files.select("path", "text"), templates, threshold, whole_threshold), "notices")
    near = nearest_licences(files.select("path"), own)
    rows = files.select(F.struct(*rest).alias("row"), "path", F.regexp_extract("path", r"^(.*/)?[^/]*$", 1).alias("folder"))
    return rows.join(own, "path", "left").join(near, "folder", "left").select(
        "row.*", F.coalesce("license", "inherited").alias("license"), "score", "notice",
        F.when(F.col("license").isNull(), F.col("licence_file")).alias("licence_file"))
