"""Secret scan: candidate tokens judged by a random forest.

Candidates are runs of sixteen or more letters, digits and key signs that hold a digit or are
all capitals, and whatever is assigned to, or quoted after, a word such as password. Most are
harmless (addresses, file paths, version names, hashes of builds, plain words), so a random
forest trained on labelled findings removes the false positives. It sees the length of a
candidate, how often its characters change kind, how much of it common words and word parts
cover, whether it is part of a path or address, and the words on both sides.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.pinning import pin_columns

TOKEN_CHARS = "A-Za-z0-9+/=_.@:-"
SECRET_NAMES = r"secret|token|passw|pwd|credential|api.?key|access.?key|private.?key|bearer"
# What follows such a name: the end of it, then a sign of assignment or a quote.
ASSIGNING = r"[A-Za-z_]{0,10}[\"']?(?:\s{0,2}[:=]{1,2}>?\s{0,2}[\"']?|\s[\"'])"
ASSIGNED = (r"(?<=[:=>\"'\s])(?<=[:=>\"']\s{0,2})(?=[^\s\"':=>])"
            rf"(?<=(?i:{SECRET_NAMES}){ASSIGNING})[^\s\"'<>]{{4,}}")
LONG_RUN = (rf"(?<![{TOKEN_CHARS}])(?![\w.-]{{0,20}}(?i:{SECRET_NAMES}){ASSIGNING})"
            rf"(?=[{TOKEN_CHARS}]*?(?:[0-9]|[A-Z]{{16}}))[{TOKEN_CHARS}]{{15,}}[A-Za-z0-9=]")
CANDIDATE = f"{ASSIGNED}|{LONG_RUN}"
CONTEXT_CHARS = 40           # of the same line, on each side
REPLACEMENT = "<SECRET>"

SECRET_WORDS = f"(?i){SECRET_NAMES}"
HARMLESS_WORDS = r"(?i)commit|sha|md5|checksum|hash|version|revision|uuid|build|digest|example"
# Everyday words and word parts, also in code, paths and addresses; what they cover is rarely random.
DICTIONARY = (r"(?i)about|account|admin|after|article|back|blog|build|class|client|com|config|"
              r"content|data|date|default|document|domain|example|file|final|from|group|home|"
              r"image|index|info|item|key|lib|list|local|log|mail|main|model|name|net|news|node|"
              r"number|order|org|page|part|path|photo|post|product|project|release|report|"
              r"search|server|service|site|source|src|static|system|table|test|text|the|time|"
              r"type|update|upload|user|value|version|view|web|www|"
              r"able|ally|ance|and|are|been|ber|can|character|com|could|each|ence|ever|every|for|"
              r"has|have|heit|ical|ight|ing|inter|ism|ist|ity|keit|less|ment|must|nation|ness|not|"
              r"only|ous|over|proto|required|sch|self|should|some|ther|they|this|tion|tive|ung|"
              r"under|ver|was|were|will|with|word|you")
FEATURES = ("length", "changes", "covered", "digits", "signs", "in_path", "secret_word",
            "harmless_word", "assigned", "plain", "closed", "harmless_after", "goes_on")


def _features(token: Column, before: Column, after: Column) -> dict[str, Column]:
    """What the forest sees of a token and the text of its line on both sides."""
    size = F.length(token)
    left_after = lambda pattern: F.length(F.regexp_replace(token, pattern, ""))
    kinds = F.regexp_count(token, F.lit(r"[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])|[a-z](?=[A-Z])"))
    has = lambda text, pattern: F.coalesce(text.rlike(pattern), F.lit(False)).cast("double")
    return {
        "length": size, "changes": kinds / size,
        "covered": 1 - left_after(DICTIONARY) / size, "digits": 1 - left_after("[0-9]") / size,
        "signs": 1 - left_after(r"[^A-Za-z0-9]") / size,
        "in_path": has(token, r"@|://|^/|/.*/|\.[a-z]{2,4}$|^[0-9.:/-]+$"),
        "secret_word": has(F.concat_ws(" ", before, F.regexp_extract(token, "^[^=:]*[=:]", 0)),
                           SECRET_WORDS),
        "harmless_word": has(before, HARMLESS_WORDS),
        "assigned": has(before, r"[=:]\s*[\"']?$"),
        "plain": has(token, r"^[A-Za-z]?[a-z]+[.,;:!?)]*$|^[$%{]"),
        "closed": has(after, r"^[\"']"),
        "harmless_after": has(after, HARMLESS_WORDS),
        "goes_on": has(after, r"^,?\s+[a-z]+\s+[a-z]+"),
    }


def candidates(docs: DataFrame) -> DataFrame:
    """Each candidate of ``docs`` (doc_id, text): doc_id, start (from 0), token, before, after.

    Null and empty texts have none. A candidate that a text repeats is found each time.
    """
    found = docs.where(F.col("text").rlike(CANDIDATE)).select(
        "doc_id", "text", F.monotonically_increasing_id().alias("row"))
    # Splitting at the candidates gives the text between them, and with it every position.
    found = pin_columns(found, tokens=F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0)),
                        between=F.split("text", CANDIDATE, -1)).drop("text")
    rows = found.select("doc_id", "row", "between", F.posexplode("tokens").alias("i", "token"))
    gap = F.get("between", F.col("i"))
    rows = rows.select(
        "doc_id", "row", "i", "token", (F.length(gap) + F.length("token")).alias("step"),
        F.regexp_extract(gap, rf"[^\n]{{0,{CONTEXT_CHARS}}}\z", 0).alias("before"),
        F.regexp_extract(F.get("between", F.col("i") + 1), rf"\A[^\n]{{0,{CONTEXT_CHARS}}}", 0)
        .alias("after"))
    end = F.sum("step").over(Window.partitionBy("row").orderBy("i"))
    return rows.select("doc_id", (end - F.length("token")).alias("start"), "token", "before",
                       "after")


def example_findings(spark: SparkSession, rows: int = 4000, seed: int = 5) -> DataFrame:
    """Labelled findings (token, before, after, label) of common kinds, for a first forest.

    Keys, tokens and passwords in the forms that code and configuration give them (label 1),
    and mail addresses, links, paths, versions, numbers, times, build hashes, words in capitals
    and plain words or placeholders after a secret's name (label 0).
    Replace or extend them by findings that people have checked.
    """
    words = "the of service client report order page value with from model data list".split()
    pick = lambda salt, options: F.get(F.array(*map(F.lit, options)), F.pmod(F.xxhash64(
        "id", F.lit(seed + salt)), F.lit(len(options))).cast("int"))
    digest = lambda salt: F.sha2(F.concat_ws("-", "id", F.lit(seed + salt)), 256)
    number = lambda salt, size: F.lpad(F.pmod(F.xxhash64("id", F.lit(seed + salt)), F.lit(
        10 ** size)).cast("string"), size, "0")
    key = F.regexp_replace(F.base64(F.unhex(digest(1))), "=", "")
    random = [F.substr(digest(2), F.lit(1), pick(3, [20, 32, 40, 64])), key,
              F.concat(F.lit("AKIA"), F.upper(F.substr(digest(4), F.lit(1), F.lit(16)))),
              F.concat(pick(5, ["ghp_", "sk-", "xoxb-", "glpat-"]), key),
              F.concat(F.lit("AKIA"), F.translate(F.upper(F.substr(digest(4), F.lit(1), F.lit(16))),
                                                  "0123456789", "GHIJKLMNOP")),
              F.concat(F.initcap(pick(28, words)), number(29, 2), pick(30, ["", "!", "&", "#x", "$"]),
                       F.substr(key, F.lit(1), pick(31, [2, 4, 6]))),
              F.concat(F.substr(key, F.lit(1), pick(32, [5, 8, 12])), pick(33, ["!", "&7", "%q", "*"]))]
    name = F.concat_ws("", pick(6, words), pick(7, words))
    harmless = [
        F.concat(name, F.lit("."), number(8, 2), F.lit("@mail.example.com")),
        F.concat(F.lit("https://www."), name, F.lit(".org/"), number(9, 4), F.lit("/"), name),
        F.concat(F.lit("/usr/lib/"), name, F.lit("/"), pick(10, words), number(11, 2), F.lit(".py")),
        F.concat(name, F.lit("-"), number(12, 1), F.lit("."), number(13, 2), F.lit(".0-release")),
        number(14, 16), F.concat(F.lit("2024-05-"), number(15, 2), F.lit("T"), number(16, 2),
                                 F.lit(":"), number(17, 2), F.lit(":00")),
        F.concat_ws("_", name, pick(18, words), number(19, 2)),
        F.upper(F.concat(name, pick(34, words), F.lit("national"), pick(35, words))),
        F.substr(digest(20), F.lit(1), pick(21, [32, 40, 64]))]
    loose = [pick(36, words), F.concat(pick(36, words), pick(37, [".", ",", ";", ")"])), name,
             F.concat(F.lit("${"), name, F.lit("}")), F.concat(name, F.lit("_"), pick(38, words))]
    choose = lambda salt, options: F.get(F.array(*options), F.pmod(F.xxhash64(
        "id", F.lit(seed + salt)), F.lit(len(options))).cast("int"))
    secret = F.col("id") % 2 == 0
    holder = F.concat(name, F.lit(" "), pick(22, [
        "token", "secret", "api_key", "password", "access_key", "client_secret", "Bearer"]),
        pick(23, [" = \"", ": ", "=\"", " ", ": '"]))
    plain = choose(24, harmless)
    context = F.when(plain == harmless[-1], F.concat(name, F.lit(" "), pick(25, [
        "commit ", "sha1: ", "checksum = ", "md5 ", "build "]))).otherwise(
        F.concat(name, pick(26, [" ", ": ", " = ", " \""])))
    named = ~secret & (F.pmod(F.xxhash64("id", F.lit(seed + 39)), F.lit(4)) == 0)
    sentence = F.concat(pick(40, ["", " "]), pick(41, words), F.lit(" "), pick(42, words))
    after = F.when(holder.rlike("[\"']$"), F.substring(holder, -1, 1)).otherwise("")
    return spark.range(rows).select(
        F.when(secret, choose(27, random)).when(named, choose(43, loose)).otherwise(plain).alias("token"),
        F.when(secret | named, holder).otherwise(context).alias("before"),
        F.when(secret | named, F.concat(after, pick(44, ["", " ", ")", ";"]))).otherwise("").alias("_end"),
        F.concat(F.lit(" "), sentence).alias("_more"), pick(45, [0, 1]).alias("_goes_on"),
        secret.cast("double").alias("label")).select(
        "token", "before", F.concat("_end", F.when(F.col("_goes_on") == 1, F.col("_more")).otherwise(
            "")).alias("after"), "label")


def _assembled(rows: DataFrame) -> DataFrame:
    features = _features(F.col("token"), F.col("before"), F.col("after"))
    rows = rows.withColumn("_seen", F.struct(*(features[n].cast("double").alias(n)
                                               for n in FEATURES)))
    rows = rows.select("*", *(F.col("_seen")[n].alias(f"_{n}") for n in FEATURES)).drop("_seen")
    made = VectorAssembler(inputCols=[f"_{n}" for n in FEATURES], outputCol="_features"
                           ).transform(rows)
    return made.drop(*(f"_{n}" for n in FEATURES))


def train_forest(findings: DataFrame, trees: int = 20, depth: int = 6, seed: int = 5
                 ) -> RandomForestClassificationModel:
    """A random forest from labelled findings (token, before, after, label 0 or 1)."""
    return RandomForestClassifier(
        featuresCol="_features", labelCol="label", numTrees=trees, maxDepth=depth, seed=seed
    ).fit(_assembled(findings))


def scan_secrets(docs: DataFrame, forest: RandomForestClassificationModel, threshold: float = 0.5
                 ) -> DataFrame:
    """Every candidate of ``docs`` (doc_id, text) with its probability and verdict.

    Returns doc_id, start and length (code points), token_sha256, probability, is_secret and
    token. Texts that are null, empty or without a candidate give no row; repeated rows give
    their findings each.
    """
    judged = forest.transform(_assembled(candidates(docs)))
    chance = vector_to_array("probability")[1]
    return judged.select(
        "doc_id", "start", F.length("token").alias("length"), F.sha2("token", 256).alias(
            "token_sha256"), chance.alias("probability"), (chance >= threshold).alias("is_secret"),
        "token")


def redact_secrets(docs: DataFrame, forest: RandomForestClassificationModel,
                   threshold: float = 0.5) -> DataFrame:
    """``docs`` (doc_id, text) in which ``<SECRET>`` stands for every secret found.

    All rows and columns are kept; n_chars, where there is one, follows the new text. Only documents with a
    candidate are joined to the findings; a secret is replaced wherever its document has it.
    """
    suspect = F.coalesce(F.col("text").rlike(CANDIDATE), F.lit(False))
    found = scan_secrets(docs, forest, threshold).where("is_secret").groupBy(
        F.col("doc_id").alias("_id")).agg(F.collect_set("token").alias("_tokens"))
    cleaned = docs.where(suspect).join(found, F.col("doc_id").eqNullSafe(F.col("_id")), "left")
    text = F.aggregate(F.coalesce("_tokens", F.array().cast("array<string>")), F.col("text"),
                       lambda text, token: F.replace(text, token, F.lit(REPLACEMENT)))
    cleaned = cleaned.withColumn("text", text)
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return docs.where(~suspect).unionByName(cleaned.select(*(f"`{c}`" for c in docs.columns)))
