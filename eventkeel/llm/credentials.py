"""Find credentials in texts and blank them out.

Long strings of letters and digits, whatever is assigned to a name such as
"password", and passwords in URLs are candidates, however many a word has.  A
random forest tells credentials from checksums, identifiers, addresses and file
names by the candidate's length, by how often its characters change kind, by how
much of it is made of dictionary words, by path signs in it, by the mark of a
known issuer and by the words before it.

It learns from labelled findings, and from strings of the texts themselves that
neither a name nor an issuer's mark points to.  The dictionary holds the words
that most texts use.  Everything runs as DataFrame expressions and Spark ML.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from eventkeel.llm.tables import materialise, read

ACCEPTED = 0.5
TREES, DEPTH = 20, 6
MASK = "[credential]"

FREQUENT_WORDS = 5000  # size of the dictionary taken from the texts
ORDINARY_STRINGS = 1000  # strings of the texts that the forest learns as no credentials

# Names of credentials, also as part of a longer name, but not as part of another word.
_SECRET_WORDS = (r"(?:(?i:passwords?|passwd|passphrase|pwd|secrets?|tokens?|api.?keys?|access.?keys?|private.?key|client.?key|credentials?|"
                 r"bearer)(?![a-z])|(?<![A-Za-z])(?i:auth|authorization)(?![A-Za-z]))")
# Words near strings that only look like a credential.
_OTHER_WORDS = (r"(?i)(commit|sha\d*|md5|hash|checksum|digest|etag|uuid|guid|revision|version|build|order|invoice|isbn|phone|"
                r"tracking|image|file|path|see|visit|mail|integrity|fingerprint|example|placeholder)\W*\S{0,3}$")
# Marks that well-known services put before the keys they issue.
_ISSUED = r"^(?:AKIA|ASIA|AIza|gh[opsur]_|github_pat_|glpat-|[sr]k_live_|xox[abprs]-|ya29\.|npm_|hf_|eyJ[\w-]{10,}\.eyJ)"
# Words and word parts of identifiers and placeholders.
_DICTIONARY = ("about account address after archive article before build change client config content copy country create data "
               "date default demo dummy email example file first foo bar from here image index info insert item last letter line "
               "list local long main model module name news null number object order page part password photo place plain post "
               "product project public query read release report request result sample search season secret select server "
               "service shop short some start state string summer system table test text time title token topic update user "
               "value version video view water week winter with word world your the and for not key api app xxx").split()

_RUN = r"[A-Za-z0-9+/_.~-]"
# A digit within a long run, or a telling name: texts without either have no candidate.
_PERHAPS = (rf"[0-9]{_RUN}{{9}}|{_RUN}{{9}}[0-9]|://[^\s/@]+@|"
            r"(?i:passw|passp|pwd|secret|token|api.?key|access.?key|client.?key|private.?key|credential|auth|bearer)")
# Words end at white space, and within it where the next assignment or quoted string begins.
_BREAK = r"\s+|(?<=[,;&?{|])(?=[\"'`]?[\w.-]{1,40}[\"'`]?[=:])|(?<=[,;|])(?=[\"'`])"
# A whole run with its padding; neither a name that something is assigned to nor a part of a mail address.
_VALUE = rf"(?<!{_RUN})(?!(?<=@)[\w-]+\.\w)({_RUN}{{8,}}+(?:={{1,2}}(?![=\"'`]?{_RUN}))?+)(?![@=])"
_URL_PASSWORD = r"://(?:[^\s/:@]*+:)?+([^\s/@]{4,}+)@"
_IN_URL = r"://[^\s/:@]*:$"
# From a telling name to what is assigned to it.
_ASSIGN = r"[\w.-]{0,40}[\"'`\])]*\s*(?:[=:>]{1,3}|\bis\b)\s*[\"'`(]*"
# What is assigned may have any signs; it ends at a quote, a tag or the next assignment.
_ANY = r"((?:(?![&,;][\"']?[\w.-]{1,40}[\"']?[=:])(?![.,;)\]}&?{|]{1,8}(?:[\s\"'`<>]|$))[^\s\"'`<>]){8,}+)"

FEATURES = ["length", "changes", "digits", "vowels", "dictionary", "path", "issued", "quoted", "near_secret", "near_other", "assigned"]


def candidates(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """Possible credentials of ``docs`` (with ``text``): the key column, value, lead (what stands before it)."""
    end = lambda text: F.substring(text, -100, 100)
    words = (docs.filter(F.col("text").rlike(_PERHAPS)).select(key, F.split("text", _BREAK).alias("words"))
             .select(key, F.filter(F.transform("words", lambda word, i: F.struct(
                 word.alias("word"), F.concat_ws(" ", end(F.get("words", i - 2)), end(F.get("words", i - 1))).alias("before"))),
                 lambda one: F.length(one["word"]) >= 8).alias("words")))
    # The outer form: for the plain one Spark adds a filter that splits the text anew for every word.
    words = words.select(key, F.explode_outer("words").alias("one")).select(key, "one.before", "one.word")
    every = lambda pattern: F.regexp_extract_all("word", F.lit(pattern), F.lit(1))
    assigned = F.when(F.col("before").rlike(_SECRET_WORDS + _ASSIGN + "$"), every(r"^[\"'`(]*" + _ANY)).otherwise(
        every(_SECRET_WORDS + _ASSIGN + _ANY))
    # Those without other signs are runs, which the first pattern finds.
    assigned = F.filter(assigned, lambda value: value.rlike(rf"(?!=+$)(?!{_RUN})."))
    found = words.select(key, F.explode_outer(F.transform(
        F.concat(every(_VALUE), F.array_union(every(_URL_PASSWORD), assigned)), lambda value: F.struct(
            value.alias("value"), F.concat_ws(" ", "before", end(F.call_function("substring_index", F.col("word"), value, F.lit(1)))).alias("lead")))).alias("one"))
    # Of several assignments in a word only the value's own tells about it.
    lead = F.regexp_replace("one.lead", r"^.*[&,;?{](?=[^&,;?{]*[=:])", "")
    named = F.col("lead").rlike(_SECRET_WORDS + _ASSIGN + r"\s*$") | F.col("lead").rlike(_IN_URL)
    return (found.select(key, "one.value", lead.alias("lead")).filter("value <> ''")
            .filter(named | ((F.length("value") >= 16) & F.col("value").rlike("[0-9]") & F.col("value").rlike("[A-Za-z]"))))


def frequent_words(docs: DataFrame, most: int = FREQUENT_WORDS) -> list[str]:
    """The ``most`` words of at least three letters that most texts have."""
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"(?<![a-z])[a-z]{3,20}+(?![a-z])"), F.lit(0)))
    counts = docs.select(F.explode(words).alias("word")).groupBy("word").count().filter("count > 1")
    # Written first: collected at once, every task would send as many words to the driver.
    return [row.word for row in materialise(counts.orderBy(F.desc("count"), "word").limit(most), "words").collect()]


def describe(found: DataFrame, dictionary: list[str]) -> DataFrame:
    """Add the forest's features to candidates."""
    value, size = F.col("value"), F.length("value")

    def share(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern)) / size

    changes = share("[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])|[a-z](?=[A-Z])|[A-Z](?=[a-z])")
    parts = F.transform(F.regexp_extract_all(value, F.lit("[A-Z]?[a-z]{2,}+|[A-Z]{3,}+"), F.lit(0)), F.lower)
    known = F.aggregate(F.filter(parts, lambda part: part.isin(dictionary)), F.lit(0), lambda sum_, part: sum_ + F.length(part)) / size
    return found.withColumns({
        "length": F.least(size, F.lit(200)).cast("double"), "changes": changes, "digits": share("[0-9]"),
        "vowels": share("(?i)[aeiou](?=[b-df-hj-np-tv-z])"), "dictionary": known, "path": share("[/.~]|-(?=[a-z]+-)"),
        "issued": value.rlike(_ISSUED).cast("double"), "quoted": F.col("lead").endswith("`").cast("double"),
        "near_secret": (F.col("lead").rlike(_SECRET_WORDS) | F.col("lead").rlike(_IN_URL)).cast("double"),
        "near_other": F.col("lead").rlike(_OTHER_WORDS).cast("double"),
        "assigned": F.col("lead").rlike(r"[=:>]\s*[\"'`(]?$").cast("double")})


def labelled_findings(spark: SparkSession, count: int = 4000) -> DataFrame:
    """Made-up findings for training: doc_id, text, label (1: a credential).

    The strings are drawn from hashes; none is a real credential.
    """
    text, hexa = F.concat, F.sha2(F.col("doc_id").cast("string"), 512)
    mixed = F.regexp_replace(F.base64(F.unhex(hexa)), "[+/=]", "x")
    some = lambda *words: F.element_at(F.array(*map(F.lit, words)), (F.pmod(F.xxhash64("doc_id", F.lit(len(words))), F.lit(len(words))) + 1).cast("int"))
    name = some("token", "secret", "password", "api_key", "access_key", "auth_token", "client_secret", "apikey")
    join = some(" = \"", ": \"", "=", ": ", " = '", "=\"")
    word = some("summer", "project", "winter", "article", "default", "content", "server", "product")
    size = 20 + F.pmod(F.xxhash64("doc_id"), F.lit(24))
    lines = [
        (1, text(name, join, F.substring(hexa, 1, 40))), (1, text(name, join, F.substring(hexa, 1, 32))),
        (1, text(name, join, F.substr(mixed, F.lit(1), size.cast("int")))), (1, text(F.lit("use AKIA"), F.upper(F.substring(mixed, 1, 16)))),
        (1, text(F.lit("with ghp_"), F.substring(mixed, 1, 36))), (1, text(F.lit("Authorization: Bearer "), F.substring(mixed, 1, 60))),
        (1, text(F.lit("then sk_live_"), F.substring(mixed, 1, 24))), (1, text(name, join, F.substring(mixed, 1, 12))),
        (1, text(F.lit('{"access_key":"'), F.upper(F.substring(mixed, 1, 20)), F.lit('","secret_key":"'), F.substring(mixed, 21, 40), F.lit('"}'))),
        (1, text(F.lit("postgres://admin:"), F.substring(mixed, 1, 12), F.lit("@db.internal:5432/prod"))),
        (1, text(name, join, F.substring(mixed, 1, 4), F.lit("$"), F.substring(mixed, 5, 4), F.lit("!"), F.substring(mixed, 9, 4))),
        (1, text(F.lit("<"), name, F.lit(">"), F.substring(hexa, 1, 32), F.lit("</"), name, F.lit(">"))),
        (1, text(F.lit("run it with `"), F.substring(hexa, 1, 40), F.lit("`"))),
        (0, text(F.lit("https://www.example.com/login?next=/account/"), word, F.lit("/page-"), F.substring(hexa, 1, 2), F.lit("&from=/"), word, F.lit("/list-20"))),
        (0, text(name, join, F.lit("${"), word, F.lit("_password}"))), (0, text(F.lit("mysql://user:password@"), word, F.lit(".example.com/"), word)),
        (0, text(some("commit ", "sha1: ", "md5 = ", "checksum ", "digest: ", "revision "), F.substring(hexa, 1, 40))),
        (0, text(some("uuid ", "id: ", "order ", "see "), F.regexp_replace(F.substring(hexa, 1, 32), "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"))),
        (0, text(name, join, F.lit("your_"), word, F.lit("_key_here"))), (0, text(name, join, F.lit("example-"), word, F.lit("-placeholder"))),
        (0, text(F.lit("see https://www."), word, F.lit(".example.com/archive/2020/"), word, F.lit("-"), F.substring(hexa, 1, 3), F.lit(".html"))),
        (0, text(F.lit("file images/"), word, F.lit("/photo_2020_"), F.substring(hexa, 1, 4), F.lit(".png"))),
        (0, text(F.lit("mail "), word, F.lit("."), F.substring(hexa, 1, 2), F.lit("@mail6.example.com"))),
        (0, text(F.lit("the "), word, F.lit("_"), some("list", "index", "value", "update"), F.lit("_version_2 of it"))),
        (0, text(some("user=", "title: ", "nickname=", "label = "), word, F.substring(hexa, 1, 2), F.lit("builder"), F.lit(1980) + F.pmod("doc_id", F.lit(40)))),
        (0, text(F.lit("part no. "), F.upper(F.substring(mixed, 1, 4)), F.lit("-"), F.substring(hexa, 1, 12), some("-A", "/7", "-XL"))),
        (0, text(F.lit("@font-face src:url(data:font/woff2;base64,"), F.substring(mixed, 1, 80), F.lit(")"))),
        (0, text(F.lit("https://maps.example.com/?place="), F.substring(mixed, 1, 27), F.lit("&zoom=7"))),
        (0, text(F.lit("doi "), F.lit("10."), F.lit(1000) + F.pmod("doc_id", F.lit(8999)), F.lit("/j."), word, F.lit(".2019."), F.substring(hexa, 1, 6))),
        (0, text(some("commit `", "see revision `", "sha256 `"), F.substring(hexa, 1, 40), F.lit("`"))),
        (0, text(name, F.lit("_count = 12345678"), F.pmod("doc_id", F.lit(1000)))),
        (0, text(some("a tokenizer of ", "the secretary wrote ", "the author "), F.substring(mixed, 1, 18), F.lit("7a")))]
    rows = spark.range(count).withColumnRenamed("id", "doc_id")
    kind = F.pmod("doc_id", F.lit(len(lines)))
    made = F.coalesce(*(F.when(kind == k, line) for k, (_, line) in enumerate(lines)))
    label = F.coalesce(*(F.when(kind == k, F.lit(label)) for k, (label, _) in enumerate(lines)))
    return rows.select("doc_id", made.alias("text"), label.cast("double").alias("label"))


def findings(docs: DataFrame, labelled: DataFrame, key: str = "doc_id") -> DataFrame:
    """Credentials in ``docs`` (with ``text``): the key column, value, occurrences, score.

    ``labelled`` are findings to learn from (doc_id, text, label).  One row per
    key and value; rows with the same key are taken together.  Null and empty
    texts have no credentials, and no documents give no rows.
    """
    dictionary = _DICTIONARY + frequent_words(docs)
    found = materialise(describe(candidates(docs, key), dictionary), "candidates")
    labelled = materialise(labelled, "findings")
    known = describe(candidates(labelled), dictionary).join(labelled.select("doc_id", "label"), "doc_id").select("label", *FEATURES)
    # The same strings every time: those with the least hashes.
    ordinary = (found.filter("near_secret = 0 and issued = 0 and quoted = 0").orderBy(F.xxhash64("value"), "value", *FEATURES).limit(ORDINARY_STRINGS)
                .select(F.lit(0.0).alias("label"), *FEATURES))
    assemble = VectorAssembler(inputCols=FEATURES, outputCol="features").transform
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=5).fit(assemble(known.unionByName(ordinary)))
    rows = forest.transform(assemble(found)).withColumn("score", vector_to_array("probability")[1])
    return (rows.filter(F.col("score") >= ACCEPTED).groupBy(key, "value")
            .agg(F.count("*").alias("occurrences"), F.max("score").alias("score")))


def without_credentials(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """``docs`` with every credential replaced by a mask; all columns stay, n_chars follows.

    Texts are told apart by their digest, so rows without an id or with a repeated one are cleaned as well.
    """
    keyed = docs.withColumn("_digest", F.sha2("text", 256))
    found = findings(keyed.select("_digest", "text"), labelled, "_digest")
    # Longer values first: a short one can be part of a long one.
    values = found.groupBy("_digest").agg(F.sort_array(F.collect_set(F.struct(F.length("value"), "value")), asc=False)["value"].alias("_values"))
    clean = F.when(F.col("_values").isNull(), F.col("text")).otherwise(
        F.aggregate("_values", F.col("text"), lambda text, value: F.replace(text, value, F.lit(MASK))))
    rows = keyed.join(values.hint("merge"), "_digest", "left").withColumn("text", clean)
    if "n_chars" in docs.columns:
        rows = rows.withColumn("n_chars", F.when(F.col("_values").isNull(), F.col("n_chars")).otherwise(F.length("text")))
    return rows.select(*docs.columns)


def found_credentials(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in the ``documents`` table, each shown by its first four characters and its SHA-256."""
    found = findings(read(spark, folder, "documents"), labelled_findings(spark))
    return found.select("doc_id", F.substring("value", 1, 4).alias("begins"), F.length("value").alias("length"),
                        F.sha2("value", 256).alias("sha256"), "occurrences", "score")
