"""Secrets in text: candidate strings, cleared of false positives by a random forest.

Candidates are long strings of letters and digits.  The forest judges each by
its length, its changes between kinds of characters, how much of it a
dictionary of the corpus covers, the path it was found under and the words
beside it.  It learns from labelled findings.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from collospark.llm import tables
from collospark.session import cut_lineage

LEAST_SIZE = 12
#: Candidates in a word: web tokens of several parts, or letters, digits and the marks of base64 and URLs.
#: An equals sign belongs to a candidate only if no value follows it.
CANDIDATE = r"(eyJ[A-Za-z0-9_-]{9,}(?:\.+[A-Za-z0-9_-]+){1,4}|[A-Za-z0-9+/_-]{12,}(?:=+(?![\"']?[A-Za-z0-9+/_=-]))?)"
NAMES = r"(?i)(passw|pwd|secret|token|api.?key|access.?key|auth|credential|private)"
PLACEHOLDER = r"(?i)(example|sample|dummy|placeholder|changeme|xxxx|your[_-])"
TEST_PATH = r"(?i)(test|example|sample|fixture|mock|docs?/)"
#: Public formats of issued keys.
ISSUED = r"^(AKIA|ASIA)[A-Z0-9]{16}$|^gh[pousr]_[A-Za-z0-9]{36}$|^sk_live_[A-Za-z0-9]{16,}$|^AIza[A-Za-z0-9_-]{35}$"
#: Words of the web addresses among the identifiers that are no secrets.
PATH_WORDS = ["articles", "posts", "news", "docs", "images", "about", "some", "title", "here", "with", "more", "index"]
IDENTIFIERS = 200        # examples of each kind of identifier
FIT_FINDINGS = 20_000    # most labelled findings that the forest is fitted on
WORD_TEXTS = 3           # a dictionary word occurs at least so often
FEATURES = ["size", "digits", "changes", "distinct", "covered", "test_path", "named", "assigned", "placeholder"]
REDACTED = "[secret]"


def find_candidates(docs: DataFrame, path: str = "source") -> DataFrame:
    """(doc_id, path, before, secret): every candidate of every text with what precedes it."""
    words = F.split(F.col("text").cast("string"), r"\s+")
    around = lambda w, i: F.when((F.length(w) >= LEAST_SIZE) & w.rlike("[0-9]|A[KS]IA[A-Z]{16}"), F.struct(
        w.alias("word"), F.concat_ws(" ", F.when(i > 1, words[i - 2]), F.when(i > 0, words[i - 1]), F.lit("")).alias("ahead")))
    hits = F.filter(F.transform(words, around), lambda h: h.isNotNull())
    found = docs.select("doc_id", F.col(path).cast("string").alias("path"), F.explode(hits).alias("hit"))
    parts = [F.regexp_extract_all("hit.word", F.lit(f"(.*?){CANDIDATE}"), F.lit(group)) for group in (1, 2)]
    found = found.select("doc_id", "path", "hit.ahead", parts[0].alias("gaps"), parts[1].alias("secrets"))
    # what precedes a candidate: the words ahead or the candidate before it, and the marks between
    each = F.transform("secrets", lambda s, i: F.struct(
        s.alias("secret"), F.concat(F.when(i > 0, F.col("secrets")[i - 1]).otherwise(F.col("ahead")), F.col("gaps")[i]).alias("before")))
    return found.select("doc_id", "path", F.explode(each).alias("hit")).select("doc_id", "path", "hit.secret", "hit.before")


def corpus_words(docs: DataFrame) -> DataFrame:
    """(word): words of 3 to 12 letters that the corpus uses more than once or twice."""
    words = docs.select(F.explode(F.split(F.lower(F.col("text").cast("string")), "[^a-z]+")).alias("word"))
    return (words.where(F.length("word").between(3, 12)).groupBy("word").agg(F.count("*").alias("n"))
            .where(F.col("n") >= WORD_TEXTS).select("word"))


def with_features(candidates: DataFrame, words: DataFrame) -> DataFrame:
    """candidates plus the forest's features."""
    text = F.col("secret")
    flag = lambda c: F.coalesce(c.cast("double"), F.lit(0.0))
    parts = (candidates.select("secret", F.explode(F.regexp_extract_all(F.lower(F.regexp_replace("secret", "(?<=[a-z])(?=[A-Z])", " ")), F.lit("[a-z]{3,12}"), F.lit(0))).alias("word"))
             .distinct().join(words, "word").groupBy("secret").agg(F.sum(F.length("word")).alias("known")))
    return candidates.join(parts, "secret", "left").withColumns({
        "size": F.length(text).cast("double"),
        "digits": F.length(F.regexp_replace(text, "[^0-9]", "")) / F.length(text),
        "changes": F.regexp_count(text, F.lit("(?<=[0-9])[A-Za-z]|(?<=[A-Za-z])[0-9]|(?<=[a-z])[A-Z]")) / F.length(text),
        "distinct": F.size(F.array_distinct(F.split(text, ""))).cast("double"),
        "covered": F.least(F.lit(1.0), F.coalesce("known", F.lit(0)) / F.length(text)),
        "test_path": flag(F.col("path").rlike(TEST_PATH)),
        "named": flag(F.col("before").rlike(NAMES)),
        "assigned": flag(F.col("before").rlike("[=:]\\s*[\"'(]?$")),
        "placeholder": flag(F.concat("before", text).rlike(PLACEHOLDER)),
    }).drop("known")


def identifiers(spark: SparkSession, each: int = IDENTIFIERS) -> DataFrame:
    """(path, before, secret): made-up UUIDs, commit hashes and dated web addresses, which are long and mixed but public."""
    code = F.sha1(F.col("id").cast("string"))
    word = lambda i: F.element_at(F.array(*map(F.lit, PATH_WORDS)), F.pmod(F.hash("id", F.lit(i)), F.lit(len(PATH_WORDS))) + 1)
    kinds = F.array(
        code, F.regexp_replace(F.substring(code, 1, 32), "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"),
        F.concat(F.lit("/"), word(0), F.lit("/"), 1990 + F.pmod("id", F.lit(40)), F.lit("/0"), 1 + F.pmod("id", F.lit(9)), F.lit("/"),
                 F.concat_ws("-", word(1), word(2), word(3))))
    return spark.range(each).select(F.lit("").alias("path"), F.lit("see ").alias("before"), F.explode(kinds).alias("secret"))


def format_label() -> Column:
    """1 for keys in an issued format or assigned to a secret's name, 0 for plain numbers and placeholders, else null."""
    named = (F.col("named") == 1) & (F.col("assigned") == 1) & (F.col("digits") > 0)
    return (F.when(F.col("placeholder") == 1, 0.0).when(F.col("secret").rlike(ISSUED) | named, 1.0)
            .when((F.col("digits") == 1) | (F.col("covered") > 0.5), 0.0))


def judge(candidates: DataFrame, labelled: DataFrame, fit_findings: int = FIT_FINDINGS) -> DataFrame:
    """The candidates that the forest holds for secrets; both with features, labelled with label 0.0 or 1.0.

    Without findings of both kinds nothing can be learned, and every candidate
    gets the only label there is: none are secrets without any finding.
    """
    kinds = {r["label"]: r["n"] for r in labelled.groupBy("label").agg(F.count("*").alias("n")).collect() if r["label"] is not None}
    if len(kinds) < 2:
        return candidates.where(F.lit(1.0 in kinds))
    share = min(1.0, fit_findings / sum(kinds.values()))
    rows = labelled.where("label is not null").where(F.pmod(F.xxhash64("secret"), F.lit(1_000_000)) < share * 1_000_000)
    assemble = VectorAssembler(inputCols=FEATURES, outputCol="features")
    forest = RandomForestClassifier(numTrees=20, maxDepth=6, seed=5).fit(assemble.transform(rows).select("features", "label").coalesce(4))
    return forest.transform(assemble.transform(candidates)).where("prediction = 1").select(*candidates.columns)


def find_secrets(docs: DataFrame, findings: DataFrame | None = None) -> DataFrame:
    """(doc_id, secret, before) of every secret.

    ``findings`` are labelled candidates (path, before, secret, label).
    Without them the candidates in public key formats and plain numbers of
    docs itself serve as such, beside made-up public identifiers.  Null and empty texts hold no secrets.
    """
    words = cut_lineage(corpus_words(docs))
    candidates = cut_lineage(with_features(find_candidates(docs), words))
    if findings is not None:
        labelled = with_features(findings, words)
    else:
        public = with_features(identifiers(docs.sparkSession), words).withColumn("label", F.lit(0.0))
        labelled = candidates.withColumn("label", format_label()).unionByName(public, allowMissingColumns=True)
    return judge(candidates, labelled).select("doc_id", "secret", "before")


def redact_secrets(docs: DataFrame) -> DataFrame:
    """docs with every secret in the text replaced by a mark; no row is dropped."""
    # rows are told apart by a key of their own, as a doc_id may be missing
    docs = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    found = find_secrets(docs.withColumn("doc_id", F.col("_row"))).groupBy(F.col("doc_id").alias("_row")).agg(
        F.array_sort(F.collect_set("secret"), lambda a, b: F.length(b) - F.length(a)).alias("_secrets"))
    clean = F.aggregate(F.coalesce("_secrets", F.array().cast("array<string>")), F.col("text"), lambda t, s: F.replace(t, s, F.lit(REDACTED)))
    return docs.join(found, "_row", "left").withColumn("text", clean).select(*docs.drop("_row").columns)


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """(doc_id, n_secrets, secrets) of the whole documents table."""
    docs = tables.read_documents(spark, base)
    found = find_secrets(docs).groupBy("doc_id").agg(F.count("*").alias("n_secrets"), F.array_sort(F.collect_set("secret")).alias("secrets"))
    return (docs.select("doc_id").join(found, "doc_id", "left")
            .select("doc_id", F.coalesce("n_secrets", F.lit(0)).alias("n_secrets"), F.coalesce("secrets", F.array().cast("array<string>")).alias("secrets")))
