"""Credentials in texts, told from look-alikes by a random forest.

Candidates are long runs of key characters, and whatever of 6 characters or more
is assigned to a name or follows a word such as "password".  The forest judges
length, changes of character class, the part that dictionary words cover, whether
the candidate belongs to a path, and the words beside it.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fairway.llm.common import bind, stage

_SECRET_NAME = "secret|token|passw|passphrase|pwd|key|auth|bearer|credential"
#: What stands before a value: a name and = or :, or a word for a secret.
_GIVEN = r"\w[\"']?\s{0,3}[=:]\s{0,3}|(?i:secret|token|password|passwd|passphrase|passcode|pwd|bearer|key|credentials?)(?i:\s(?:is|was))?:?\s{1,3}"
# short looks back come first, as they rule out most places at little cost
_ENDS = r"(?<=[=:]\s{0,3}|(?i:ret|ken|ord|swd|ase|ode|pwd|rer|key|ial|als|\sis|was):?\s{1,3})"
_CANDIDATE = "|".join((
    r"(?<=:)(?<=://[^\s:/@]{0,64}:)[^\s/@]+(?=@)",  # the password in an address
    rf"(?<=[\"])(?<=(?:{_GIVEN})\")[^\s\"]{{6,}}",
    rf"(?<=['])(?<=(?:{_GIVEN})')[^\s']{{6,}}",
    r"(?<==)(?<=[?&][\w.-]{1,40}=)[^\s\"'&#]{6,}",
    rf"(?<=[\s=:])(?!//){_ENDS}(?<={_GIVEN})[^\s\"'<>]{{5,}}[^\s\"'<>,;.)\]}}]",
    r"[A-Za-z0-9+/_-]{20,}(?:={1,2}(?![\w+/=-]))?",
))
_BESIDE = 40
MASK = "<secret>"
#: Words that names and prose are made of, for the part of a candidate that they cover.
DICTIONARY = ("the", "and", "ing", "tion", "for", "with", "that", "test", "example", "sample", "user", "name", "data", "file", "config",
              "class", "service", "factory", "manager", "handler", "request", "response", "value", "index", "list", "string", "number",
              "your", "here", "change", "secret", "token", "password", "key", "http", "www", "lib", "usr", "src", "main", "home", "image")
_CHANGES = "|".join(f"(?<=[{c}])(?=[^{c}])" for c in ("a-z", "A-Z", "0-9"))


def candidates(docs: DataFrame) -> DataFrame:
    """``doc_id, text_key, place, start, candidate, before, after``: every candidate of every whole text.

    ``start`` counts characters from 0; ``before`` and ``after`` are up to 40
    characters beside it, up to the next candidate; but the name that a value is
    assigned to always counts.  Null texts have no candidates.
    """
    def before(parts: Column, i: Column) -> Column:
        gap = F.get(parts, i)
        assigned = gap.rlike(r"""^["']?\s*[=:]\s*["']?$""")
        return F.right(F.when(assigned & (i > 0), F.concat(F.get("found", i - 1), gap)).otherwise(gap), F.lit(_BESIDE))

    found = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text",
                        F.regexp_extract_all("text", F.lit(_CANDIDATE), 0).alias("found")).where(F.size("found") > 0)
    listed = bind(F.split("text", _CANDIDATE), lambda parts: F.transform("found", lambda c, i: F.struct(
        c.alias("candidate"), before(parts, i).alias("before"), F.left(F.get(parts, i + 1), F.lit(_BESIDE)).alias("after"),
        F.length(F.get(parts, i)).alias("gap"))))
    rows = found.select("doc_id", "text_key", listed.alias("listed")).dropDuplicates(["doc_id", "text_key"]).select(
        "doc_id", "text_key", F.posexplode("listed").alias("place", "c")).select("doc_id", "text_key", "place", "c.*")
    so_far = Window.partitionBy("doc_id", "text_key").orderBy("place")
    start = F.sum(F.col("gap") + F.length("candidate")).over(so_far) - F.length("candidate")
    return rows.withColumn("start", start).drop("gap")


def _described(found: DataFrame) -> DataFrame:
    """Add the features of ``candidate, before, after``."""
    c, before = F.col("candidate"), F.lower("before")
    size = F.length(c)
    left_after = lambda pattern, text=c: size - F.length(F.regexp_replace(text, pattern, ""))
    path = before.rlike(r"([./\\]|https?:\S*)$") | F.col("after").rlike(r"^[./\\]\w") | (left_after("/") > 2)
    near = bind(F.filter(F.split(before, r"[^\p{L}\d]+"), lambda w: w != ""), lambda w: F.slice(w, F.greatest(F.lit(1), F.size(w) - 2), 3))
    numbers = {
        "f_length": size, "f_changes": F.regexp_count(c, F.lit(_CHANGES)) / size,
        "f_dictionary": left_after("|".join(DICTIONARY), F.lower(c)) / size, "f_path": path.cast("int"),
        "f_digits": left_after("[0-9]") / size, "f_capitals": left_after("[A-Z]") / size,
        "f_variety": F.size(F.array_distinct(F.split(c, ""))) / size, "f_hex": c.rlike("^[0-9a-f-]+$").cast("int"),
        "f_address": before.rlike(r"://[^\s:/@]*:$").cast("int"),
        "f_assigned": F.col("before").rlike(r"""[=:]\s*["']?$""").cast("int"),
        "f_names_secret": before.rlike(_SECRET_NAME).cast("int"),
        "f_named_secret": before.rlike(rf"""({_SECRET_NAME})[\w-]*["']?\s*([=:]|is|was)?\s*(bearer\s+)?["']?$""").cast("int"),
        "f_others": left_after(r"[^A-Za-z0-9]") / size,
        "f_names_other": before.rlike("sha|md5|commit|checksum|digest|hash|uuid|integrity|example|sample").cast("int"),
    }
    return found.withColumns({**{k: v.cast("double") for k, v in numbers.items()}, "f_near": near})


def train(findings: DataFrame, trees: int = 30, seed: int = 7) -> PipelineModel:
    """Fit the forest on labelled findings: ``candidate, before, after, is_secret`` (0 or 1)."""
    described = _described(findings).withColumn("label", F.col("is_secret").cast("double"))
    numbers = [c for c in described.columns if c.startswith("f_") and c != "f_near"]
    return Pipeline(stages=[
        HashingTF(inputCol="f_near", outputCol="f_words", numFeatures=64, binary=True),
        VectorAssembler(inputCols=[*numbers, "f_words"], outputCol="features"),
        RandomForestClassifier(numTrees=trees, maxDepth=8, seed=seed),
    ]).fit(described)


def scan(docs: DataFrame, model: PipelineModel, threshold: float = 0.5) -> DataFrame:
    """All candidates of ``docs`` with ``probability`` and ``is_secret``.

    Repeated rows of a document are scanned once; an empty table has no
    findings; other columns are ignored.
    """
    found = candidates(docs)
    judged = model.transform(_described(found)).withColumn("p", vector_to_array("probability")[1])
    return judged.select(*found.columns, F.col("p").alias("probability"), (F.col("p") >= threshold).alias("is_secret"))


def mask(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """``docs`` with every secret replaced by ``<secret>``; all rows and columns stay.

    ``n_chars``, if there is such a column, is counted anew where a text changed.
    """
    changed = "_" + max(docs.columns, key=len)  # longer than any name that the documents have
    secrets = findings.where("is_secret").groupBy("doc_id", "text_key").agg(F.collect_set("place").alias("places"))
    secrets = stage(secrets, "secrets")
    places = secrets["places"]
    parts = F.split(docs["text"], _CANDIDATE)
    kept = F.transform(F.regexp_extract_all(docs["text"], F.lit(_CANDIDATE), 0), lambda c, i: F.when(F.array_contains(places, i), MASK).otherwise(c))
    text = F.array_join(F.flatten(F.transform(F.arrays_zip(parts.alias("part"), kept.alias("kept")), lambda x: F.array(x["part"], x["kept"]))), "")
    joined = docs.join(secrets, docs["doc_id"].eqNullSafe(secrets["doc_id"]) & (F.xxhash64(docs["text"]) == secrets["text_key"]), "left")
    masked = joined.select(*(F.when(places.isNull(), docs["text"]).otherwise(text).alias("text") if c == "text" else docs[c] for c in docs.columns), places.isNotNull().alias(changed))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        masked = masked.withColumn("n_chars", F.when(F.col(changed), length).otherwise(F.col("n_chars")))
    return masked.drop(changed)


def example_findings(spark: SparkSession, n: int = 6000) -> DataFrame:
    """Labelled findings to start from, until a team has its own.

    All credentials and look-alikes are made up: hashes of row numbers, set into
    the lines in which secrets, checksums, ids, paths and long names stand.
    """
    mixed = "translate(base64(unhex(sha2(concat('m', id), 256))), '+/=', 'xYz')"
    digest = "sha2(concat('d', id), 256)"
    letters = f"translate({digest}, '0123456789', 'ghinorstuy')"
    short = f"concat(left({mixed}, 3 + id % 5), substr('!@$.#%&*', 1 + id % 8, 1), substr({mixed}, 11, 2 + id % 7))"
    word = f"left({letters}, 6 + id % 8)"
    kinds = [
        (1, "token = \"", f"left({digest}, 40)", "\""), (1, "password: ", f"left({mixed}, 20 + id % 12)", ""),
        (1, "API_KEY=", f"left({mixed}, 32)", ""), (1, "Authorization: Bearer ", mixed, ""), (1, "client secret '", f"left({digest}, 32)", "'"),
        (0, "commit ", f"left({digest}, 40)", " fixes"), (0, "sha256: ", digest, ""), (0, "checksum = \"", f"left({digest}, 40)", "\""),
        (0, "open https://site.example/", f"concat('images/', left({digest}, 24), '/index')", ".html"),
        (0, "the ", f"left({letters}, 20 + id % 15)", " of"), (0, "", f"concat('the', left({letters}, 18), 'tion')", ", and"),
        (0, "token = \"", "concat('your_', repeat('x', int(16 + id % 9)), '_here')", "\""), (0, "new ", f"concat(initcap(left({letters}, 8)), 'RequestHandlerFactory')", "()"),
        (1, "password: ", short, ""), (1, "DB_PASSWORD=", short, ""), (1, "passwd = \"", short, "\""), (1, "the password is ", short, ""),
        (1, "pwd=", f"left({mixed}, 8 + id % 8)", ""), (1, "password = \"", word, "\""), (1, "postgres://admin:", short, "@db.example/main"),
        (0, "note: ", word, " of"), (0, "the token was ", word, " by"), (0, "a key ", word, ", and"), (0, "no password here. status: ", word, ""),
        (0, "name = \"", word, "\""), (0, "version = ", "concat(id % 9, '.', id % 17, '.', id % 23, '-rc', id % 4)", ""),
        (0, "time: ", "concat(10 + id % 14, ':', 10 + id % 50, ':', 10 + id % 49)", ""), (0, "mail: ", f"concat({word}, '@site.example')", ""),
        (0, "export ", f"upper(concat(left({letters}, 7), '_SERVICE_', substr({letters}, 9, 6), '_TOKEN'))", "="),
    ]
    made = F.expr("CASE id % {} {} END".format(len(kinds), " ".join(
        f"WHEN {i} THEN named_struct('is_secret', {label}, 'before', {_quoted(before)}, 'candidate', {text}, 'after', {_quoted(after)})"
        for i, (label, before, text, after) in enumerate(kinds))))
    filler = F.expr(f"concat(left({letters}, id % 7), ' ', substr({letters}, 9, 1 + id % 9), ' ')")
    return spark.range(n).select(made.alias("m"), filler.alias("filler")).select(
        "m.is_secret", "m.candidate", F.concat("filler", "m.before").alias("before"), F.concat("m.after", F.lit(" "), "filler").alias("after"))


def _quoted(text: str) -> str:
    return "'" + text.replace("'", "\\'") + "'"
