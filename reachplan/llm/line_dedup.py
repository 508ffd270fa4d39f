"""Removal of lines that repeat across or within documents, small edits included.

Lines are compared in a normal form (lower case, words only). The distinct words of
a form are put in one order that holds for all lines, the longest first and else by
hash, and forms that share two of their first five words meet. Up to three changed
words can't prevent that; of more, all but one must stand among the five. Long words
are rare, so few lines meet by chance, however many there are. Lines of few or very
long words are put in order by their runs of three characters instead.
Forms that meet are compared by length and by a 64-bit SimHash of their words, and are
linked if their edit similarity is high enough. Edits are counted in words, in lines of
few or very long words in characters. One occurrence of each connected group stays. All
work is done by built-in functions.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reachplan.llm.common import write_once
from reachplan.llm.components import connected_components

#: So many words of a form, the first in the common order, lead it to others.
LEADING = 5
#: Words of so many characters or more count as equally long in the order.
LONGEST = 31
#: Lines with fewer words, or with more characters to a word, are led by runs of three characters.
FEW_WORDS, LONG_WORDS = 6, 15
#: Most bits in which candidates may differ; 13 do on average when a fifth of the words changed, 32 in unrelated lines.
MAX_BITS = 20
#: Words are written as single characters for the edit distance: so many, from this one on.
CODES, FIRST_CODE = 20_000, 0x4E00
#: Before all lines of a key meet one another they meet so many of them, in so many rounds.
DRAWN, ROUNDS = 4, 2


def normal_form(line: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(line), r"[^\p{L}\p{N}]+", " "))


def _ones(width: int) -> int:
    return sum(1 << k for k in range(0, 64, width))


def _counted(hashed: Column, width: int) -> list[Column]:
    """One long for each bit position within a counter; together they hold all 64 bits of a hash, a counter each."""
    return [F.shiftrightunsigned(hashed, s).bitwiseAND(F.lit(_ones(width))) for s in range(width)]


def _over_half(counts: list[Column], n: Column) -> Column:
    """Bits counted in over half of ``n`` hashes, for up to 2 ** (width - 2) - 1 of them.

    Adding a constant lifts a counter's second-highest bit exactly when the
    count is over half, without touching its neighbour or the sign.
    """
    width = len(counts)
    top = 1 << (width - 2)
    lift = (F.lit(top - 1) - F.floor(n / 2)) * F.lit(_ones(width))
    over = [F.shiftleft(F.shiftrightunsigned((c + lift).bitwiseAND(F.lit(top * _ones(width))), width - 2), s) for s, c in enumerate(counts)]
    return reduce(Column.bitwiseOR, over)


def _raw_lines(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.posexplode(F.split("text", "\n")).alias("line_no", "line"))


def _lines(docs: DataFrame) -> DataFrame:
    """Non-blank lines in normal form, numbered from 0 within their document."""
    # Asking for a letter or digit is cheap; a condition on the form would make every form twice.
    return _raw_lines(docs).where(F.col("line").rlike(r"[\p{L}\p{N}]")).select("doc_id", "line_no", normal_form(F.col("line")).alias("form"))


def _by_characters(n_words: Column, length: Column) -> Column:
    return (n_words < FEW_WORDS) | (length > LONG_WORDS * n_words)


def _coded(words: Column) -> Column:
    """A string with one character for each word, equal for equal words."""
    code = lambda w: F.lpad(F.hex(F.pmod(F.xxhash64(w), F.lit(CODES)) + FIRST_CODE), 4, "0")
    return F.decode(F.unhex(F.array_join(F.transform(words, code), "")), "UTF-16BE")


def _ordered(form: Column, words: Column) -> Column:
    """Hashes of the form's words (or runs of three characters), repeats included, in the order common to all lines."""

    def place(word: Column) -> Column:
        longer = F.least(F.length(word), F.lit(LONGEST)).cast("long")
        return F.xxhash64(word).bitwiseAND(F.lit((1 << 58) - 1)) - F.shiftleft(longer, 58)

    runs = F.regexp_extract_all(form, F.lit("(?=(...))"), F.lit(1))
    return F.when(_by_characters(F.size(words), F.length(form)), F.sort_array(F.transform(runs, place))).otherwise(F.sort_array(F.transform(words, place)))


def _leading(ordered: Column) -> Column:
    """The first different hashes. Few lines repeat one among them, and only those need all repeats removed."""
    head = F.slice(ordered, 1, LEADING)
    return F.when(F.size(F.array_distinct(head)) == F.size(head), head).otherwise(F.slice(F.array_distinct(ordered), 1, LEADING))


LEADS = [f"lead{k}" for k in range(LEADING)]


def led_lines(docs: DataFrame) -> DataFrame:
    """Every line with a word: ``doc_id``, ``line_no``, ``line`` (a hash of the normal form) and ``lead0`` to ``lead4`` (hashes of its leading words)."""
    forms = _lines(docs).select("doc_id", "line_no", "form", F.split("form", " ").alias("words"))
    ordered = forms.select("doc_id", "line_no", F.xxhash64("form").alias("line"), _ordered(F.col("form"), F.col("words")).alias("ordered"))
    led = ordered.select("doc_id", "line_no", "line", _leading(F.col("ordered")).alias("lead"))
    return led.select("doc_id", "line_no", "line", *[F.get("lead", F.lit(k)).alias(c) for k, c in enumerate(LEADS)])


def hashed_lines(docs: DataFrame) -> DataFrame:
    """Every line with a word: ``doc_id``, ``line_no``, ``line`` and ``bits`` (the SimHash of the distinct words).

    Words are counted as rows, which Spark compiles to tight loops. Counters are
    as wide as a text's size can need: a word takes at least two bytes.
    """
    key = ["doc_id", "line_no", "line"]

    def counted(some: DataFrame, width: int) -> DataFrame:
        words = _lines(some).select("doc_id", "line_no", F.xxhash64("form").alias("line"), F.explode(F.array_distinct(F.split("form", " "))).alias("word"))
        sums = [F.sum(c).alias(f"c{s}") for s, c in enumerate(_counted(F.xxhash64("word"), width))]
        sums = words.groupBy(*key).agg(F.count("*").alias("n"), *sums)
        return sums.select(*key, _over_half([F.col(f"c{s}") for s in range(width)], F.col("n")).alias("bits"))

    short = F.octet_length("text") < 2 << 14
    return counted(docs.where(short), 16).union(counted(docs.where(~short), 32))


def shared_keys(forms: DataFrame) -> DataFrame:
    """Where forms meet: ``key``, ``line`` and ``hub`` (the key's smallest line) for every key that several forms have.

    Every form has up to ten keys, many of them its own alone, so only keys and
    lines are shuffled, and only once.
    """
    keys = F.array(*[F.when(F.col(b).isNotNull(), F.xxhash64(a, b)) for a, b in combinations(LEADS, 2)])
    routed = forms.select("line", F.explode(keys).alias("key")).where("key is not null")
    same = Window.partitionBy("key")
    met = routed.select("key", "line", F.min("line").over(same).alias("hub"), F.count("*").over(same).alias("members"))
    return met.where("members > 1").drop("members")


#: What tells unlikely pairs, and what edits are counted in.
TRAITS, CODED = ["bits", "n", "length"], ["few", "form", "coded"]


def _compared(docs: DataFrame, places: DataFrame) -> DataFrame:
    """``TRAITS`` and ``CODED`` of the lines whose first place ``places`` gives, read from there."""
    # Texts are shuffled once at most, and lines only after they were picked.
    wanted = write_once(places.groupBy("doc_id").agg(F.collect_list(F.struct("line", "line_no")).alias("wanted")), "line-places")
    texts = docs.select(F.col("doc_id").cast("long"), F.split("text", "\n").alias("lines")).join(wanted, "doc_id")
    picked = F.transform("wanted", lambda w: F.struct(w.line.alias("doc_id"), F.get("lines", w.line_no).alias("text")))
    texts = write_once(texts.select(F.inline(picked)), "line-texts")
    hashed = hashed_lines(texts).select("line", "bits")
    # Where documents share an id, only the one that has the line counts.
    forms = texts.select(F.col("doc_id").alias("line"), normal_form(F.col("text")).alias("form")).where(F.col("line") == F.xxhash64("form"))
    words, length = F.split("form", " "), F.length("form")
    # Characters can only count where one of two lines has few or long words; the other one is then not far from that.
    by_characters = _by_characters(F.size(words) / 2, length)
    coded = forms.select(
        "line", F.size(F.array_distinct(words)).alias("n"), length.alias("length"), _by_characters(F.size(words), length).alias("few"),
        F.when(by_characters, F.col("form")).alias("form"), _coded(words).alias("coded"))
    return coded.join(hashed, "line")


def _alike(a: str, b: str, similarity: float) -> Column:
    """Whether lengths and SimHashes leave the similarity likely."""
    lengths = F.col(f"{a}.length"), F.col(f"{b}.length")
    differing = F.bit_count(F.col(f"{a}.bits").bitwiseXOR(F.col(f"{b}.bits")))
    few = _by_characters(F.col(f"{a}.n"), lengths[0]) | _by_characters(F.col(f"{b}.n"), lengths[1])
    return (F.abs(lengths[0] - lengths[1]) <= F.greatest(*lengths) * F.lit(1 - similarity) + F.lit(1e-9)) & (few | (differing <= MAX_BITS))


def _close(a: str, b: str, similarity: float) -> Column:
    """Whether the edit similarity is high enough."""
    characters = F.expr(f"({a}.few or {b}.few) and {a}.form is not null and {b}.form is not null")
    x, y = (F.when(characters, F.col(f"{e}.form")).otherwise(F.col(f"{e}.coded")) for e in (a, b))
    most = F.floor(F.greatest(F.length(x), F.length(y)) * F.lit(1 - similarity) + F.lit(1e-9)).cast("int")
    return F.call_function("levenshtein", x, y, most) >= 0


def _links(pairs: DataFrame, compared: DataFrame, similarity: float) -> DataFrame:
    """The rows of ``pairs`` whose lines ``a`` and ``b`` are similar."""
    columns = pairs.columns
    traits, codes = (F.struct(*c) for c in (TRAITS, CODED))
    for given, accepted in ((traits, _alike("of_a", "of_b", similarity)), (codes, _close("of_a", "of_b", similarity))):
        for end in "ab":
            pairs = pairs.join(compared.select(F.col("line").alias(end), given.alias(f"of_{end}")), end)
        pairs = write_once(pairs.where(accepted).select(columns), "line-links")
    return pairs


def _moved(lines: DataFrame, roots: DataFrame) -> DataFrame:
    """``lines`` with each ``root`` replaced by the one that ``roots`` gives for it, if any."""
    to = roots.select(F.col("node").alias("root"), F.col("root").alias("_to"))
    return lines.join(to, "root", "left").withColumn("root", F.coalesce("_to", "root")).drop("_to")


def _unsettled(placed: DataFrame, settled: int) -> DataFrame:
    """The rows of keys that several groups share. In keys of up to ``settled`` lines all pairs were compared."""
    same = Window.partitionBy("key")
    told = placed.select("key", "line", "root", F.count("*").over(same).alias("members"), (F.min("root").over(same) != F.max("root").over(same)).alias("apart"))
    return write_once(told.where((F.col("members") > settled) & F.col("apart")).select("key", "line", "root"), "line-rest")


def _drawn_pairs(rest: DataFrame, turn: int) -> DataFrame:
    """Every line with up to ``DRAWN`` lines of its key that are in other groups: ``a``, ``b``, ``root_a``, ``root_b``.

    Lines are drawn by a hash, so lines that share several keys mostly meet the same ones in each.
    """
    place = F.row_number().over(Window.partitionBy("key").orderBy(F.xxhash64("line", F.lit(turn))))
    drawn = rest.withColumn("place", place).where(F.col("place") <= DRAWN).select("key", F.struct("line", "root").alias("q"))
    met = rest.select("key", F.struct("line", "root").alias("p")).join(drawn, "key").where("p.root != q.root")
    a, b = F.least("p", "q"), F.greatest("p", "q")
    return met.select(a["line"].alias("a"), b["line"].alias("b"), a["root"].alias("root_a"), b["root"].alias("root_b")).distinct()


def line_groups(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """The group of every line that has a word.

    Returns ``doc_id``, ``line_no``, ``first_doc_id`` and ``first_line_no`` (the
    group's first occurrence) and ``kept`` (whether this line is it). Lines link
    when they share a normal form, or when their normal forms are candidates
    with edit similarity of at least ``similarity``: 1 - edits / longer length, both
    in words, or in characters where a line has under six words or very long ones.
    Null texts and lines without letters or digits have no rows. A line's
    identity is a 64-bit hash of its form. Other columns are ignored; an empty
    table gives an empty result.
    """
    lines = write_once(led_lines(docs), "lines")
    first = F.min(F.struct("doc_id", "line_no")).alias("first")
    forms = write_once(lines.groupBy("line").agg(first, *[F.min(c).alias(c) for c in LEADS]), "line-forms")
    met = write_once(shared_keys(forms), "line-candidates")
    compared = write_once(_compared(docs, forms.join(met.select("line").distinct(), "line").select("line", "first.*")), "line-traits")

    # Lines first meet one line of their key, then a few drawn ones. Whatever that connects
    # needs no further comparison, so copies by the thousand with small edits cost a few links
    # each and not a pair with each other; only the rest meet one another.
    pairs = met.where("line != hub").select(F.col("line").alias("a"), F.col("hub").alias("b")).distinct()
    roots = [write_once(connected_components(_links(pairs, compared, similarity)), "line-roots")]
    rest = _unsettled(_moved(met.select("key", "line", F.col("line").alias("root")), roots[0]), 2)
    for turn in range(ROUNDS):
        roots.append(connected_components(_links(_drawn_pairs(rest, turn), compared, similarity), "root_a", "root_b"))
        rest = _unsettled(_moved(rest, roots[-1]), DRAWN + 1)

    # A pair is compared where it meets, so that only links leave the join, and under one of its keys.
    keys = rest.groupBy("line").agg(F.collect_list("key").alias("keys"))
    forms_met = rest.join(keys, "line").join(compared, "line").select("key", F.struct("line", "root", "keys", *TRAITS, *CODED).alias("form"))
    p, q = (forms_met.select("key", F.col("form").alias(x)) for x in "pq")
    once = F.array_min(F.array_intersect("p.keys", "q.keys")) == F.col("key")
    others = p.join(q, "key").where("p.line < q.line and p.root != q.root").where(_alike("p", "q", similarity)).where(once).where(_close("p", "q", similarity))
    roots.append(connected_components(others.select(F.col("p.root").alias("a"), F.col("q.root").alias("b"))))

    grouped = reduce(_moved, roots, forms.select("line", "first", F.col("line").alias("root")))
    firsts = grouped.groupBy("root").agg(F.min("first").alias("kept"))
    first_of = write_once(grouped.join(firsts, "root").select("line", F.col("kept.doc_id").alias("first_doc_id"), F.col("kept.line_no").alias("first_line_no")), "line-groups")
    kept = (F.col("doc_id") == F.col("first_doc_id")) & (F.col("line_no") == F.col("first_line_no"))
    # Equal documents under one id have their lines once.
    return lines.join(first_of, "line").select("line", "doc_id", "line_no", "first_doc_id", "first_line_no", kept.alias("kept")).distinct().drop("line")


def without_repeated_lines(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``docs`` with every line removed that an earlier line stands for.

    Columns stay as they are, but ``n_chars``, if there, follows the text. A
    document whose every line with a word was removed has nothing of its own left
    and goes; documents that had no such line stay as they are.
    """
    groups = line_groups(docs, similarity)
    cut = groups.groupBy("doc_id").agg(F.collect_list(F.when(~F.col("kept"), F.col("line_no"))).alias("_cut"), F.count_if("kept").alias("_kept"))
    kept = F.filter(F.split("text", "\n"), lambda line, k: ~F.array_contains("_cut", k))
    out = docs.join(cut.where(F.size("_cut") > 0), "doc_id", "left").where(F.col("_kept").isNull() | (F.col("_kept") > 0))
    text = F.when(F.col("_cut").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    new = {"text": text} | ({"n_chars": F.when(F.col("_cut").isNull(), F.col("n_chars")).otherwise(F.length(text))} if "n_chars" in docs.columns else {})
    return out.withColumns(new).select(docs.columns)
