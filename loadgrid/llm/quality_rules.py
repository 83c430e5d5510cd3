"""Line-first cleaning: bad lines go, then documents that lost too much text.

Only DataFrame functions. Lines are judged by how they end, by menus they stand in,
by symbols and notices, and by how many different documents share them: one
aggregation over line hashes finds notices in any language. Everything else
happens within a row. Repeated three-word windows are found by sorting a document's
window hashes, so the work per document is ``n log n`` in its words.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadgrid.llm.common import SPACE, free_name, stored

# Phrases of site furniture and licence notices, in lower case.
BOILERPLATE = (
    "all rights reserved", "cookie policy", "use of cookies", "accept cookies", "privacy policy",
    "terms of use", "terms of service", "terms and conditions", "licensed under", "released under the",
    "enable javascript", "javascript is disabled", "lorem ipsum", "subscribe to our newsletter", "sign up for",
    "click here", "read more", "share this", "powered by", "skip to content", "back to top",
    "alle rechte vorbehalten", "verwendet cookies", "verwenden cookies", "cookies akzeptieren", "datenschutzerkl",
    "nutzungsbedingungen", "lizenziert unter", "unter der lizenz", "unter einer lizenz", "newsletter abonnieren",
    "tous droits réservés", "utilise des cookies", "utilisons des cookies", "accepter les cookies",
    "politique de confidentialité", "conditions d'utilisation", "sous licence",
    "todos los derechos reservados", "utiliza cookies", "utilizamos cookies", "aceptar cookies",
    "política de privacidad", "términos de uso", "bajo licencia", "bajo la licencia",
)
# The end of a sentence, with the quotes or brackets that close after it.
SENTENCE_END = r"""(?:[。！？।]|[.!?…:;؟]["'”’»)\]]*(?=\s|$))"""


@dataclass(frozen=True)
class LineRules:
    """Limits of the line rules and of the document verdict."""

    max_heading_chars: int = 80  # longer lines must hold the end of a sentence
    max_entry_words: int = 5  # of a menu's entry, which doesn't end like a sentence
    min_menu_lines: int = 6  # so many entries in a row make a menu
    max_separators: int = 2  # of | » › • · in a line: more make it a menu
    max_symbol_share: float = 0.1  # of # * $ % & | < > among a line's characters
    max_notice_words: int = 25  # a boilerplate phrase condemns only lines up to this length
    min_sharing: int = 20  # different documents that have a line, to make it boilerplate
    min_sharing_share: float = 0.01  # of all documents, likewise
    min_kept_share: float = 0.5  # of a document's characters in lines, after cleaning
    min_words: int = 50
    max_repeated_share: float = 0.5  # of words in three-word windows that recur


def words(text: Column) -> Column:
    return F.array_remove(F.split(text, f"{SPACE}+"), "")


def _window_hashes(ws: Column) -> Column:
    """A hash of every window of three words."""
    return F.transform(
        F.slice(ws, 1, F.greatest(F.size(ws) - 2, F.lit(0))),
        lambda w, i: F.xxhash64(w, F.get(ws, i + 1), F.get(ws, i + 2)),
    )


def _by_hash(hashes: Column) -> Column:
    """Hashes with their positions, equal ones side by side."""
    return F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("place"))))


def _recurring(ordered: Column) -> Column:
    """Positions of the windows that the text has more than once, ascending."""
    again = F.filter(
        ordered,
        lambda k, i: (k["hash"] == F.get(ordered, i + 1)["hash"])
        | F.when(i > 0, k["hash"] == F.get(ordered, i - 1)["hash"]),
    )
    return F.sort_array(F.transform(again, lambda k: k["place"]))


def _words_covered(starts: Column) -> Column:
    """Words in the windows at ``starts``: each adds three, less those the next shares."""
    return F.aggregate(
        F.transform(starts, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(starts, i + 1) - p, F.lit(3)))),
        F.lit(0), lambda n, x: n + x,
    ).cast("long")


def _lines(text: Column) -> Column:
    """The lines with a word."""
    return F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def shared_lines(docs: DataFrame, text: str = "text", rules: LineRules = LineRules()) -> list[int]:
    """Hashes of the lines that many different documents have, whatever their language.

    Copies of a document count about once: documents are told apart by the smallest
    hash among their sentences, which near copies mostly have in common. A line counts
    if at least half of its documents differ in that, by one of three hashes (by a
    single one, a notice could itself be the smallest everywhere).

    At most (mean lines of a document) / ``min_sharing_share`` lines can be shared so
    widely, so the lists stay small at any number of documents.
    """
    t = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    sentences = F.array_remove(F.split(t, r"[.!?。！？\n]"), "")
    origins = [F.array_min(F.transform(sentences, lambda x: F.xxhash64(x, F.lit(i)))).alias(f"o{i}") for i in range(3)]
    rows = stored(docs.select(*origins, F.array_distinct(F.transform(_lines(t), _line_hash)).alias("lines")), "line-hashes")
    least = max(rules.min_sharing, rules.min_sharing_share * rows.count())
    lines = rows.select("o0", "o1", "o2", F.explode("lines").alias("line"))
    common = [r.line for r in lines.groupBy("line").count().where(F.col("count") >= least).collect()]
    if not common:
        return []
    spread = lines.where(F.col("line").isin(common)).groupBy("line").agg(
        F.count("*").alias("n"), F.greatest(*[F.approx_count_distinct(f"o{i}") for i in range(3)]).alias("different")
    )
    return [r.line for r in spread.where((F.col("different") >= least) & (2 * F.col("different") >= F.col("n"))).collect()]


def document_measures(
    docs: DataFrame, text: str = "text", rules: LineRules = LineRules(), shared: Collection[int] = ()
) -> DataFrame:
    """``docs`` with a struct column ``measures`` (lengthened where the name is taken).

    Fields: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed``, ``clean_text``, ``kept_share``, ``kept``.
    ``shared`` holds hashes of lines to remove, from :func:`shared_lines`. A null or
    empty text has no words and fails. Repeated rows get equal measures.
    """
    name = {k: free_name(docs, k) for k in ("measures", "_t", "_words", "_hashes", "_sorted", "_again", "_lines", "_good")}
    c = {k: F.col(f"`{v}`") for k, v in name.items()}
    out = docs.withColumn(name["_t"], F.coalesce(F.col(f"`{text}`"), F.lit("")))
    out = out.withColumn(name["_words"], words(c["_t"]))
    out = out.withColumn(name["_hashes"], _window_hashes(c["_words"]))
    out = out.withColumn(name["_sorted"], _by_hash(c["_hashes"]))
    out = out.withColumn(name["_again"], _recurring(c["_sorted"]))
    out = out.withColumn(name["_lines"], _lines(c["_t"]))
    out = out.withColumn(name["_good"], good_lines(c["_lines"], rules, shared))
    chars = lambda xs: F.aggregate(xs, F.lit(0).cast("long"), lambda n, x: n + F.length(x))
    n = F.size(c["_words"]).cast("long")
    out = out.withColumn(
        name["measures"],
        F.struct(
            n.alias("n_words"),
            F.aggregate(c["_words"], F.lit(0).cast("long"), lambda k, w: k + F.length(w)).alias("word_chars"),
            (F.length(c["_t"]) - F.length(F.regexp_replace(c["_t"], r"[#*$%&|<>]", ""))).cast("long").alias("n_symbols"),
            (F.size(c["_lines"]) - F.size(F.array_distinct(c["_lines"]))).cast("long").alias("n_dup_lines"),
            _words_covered(c["_again"]).alias("n_repeat_words"),
            F.array_join(c["_good"], "\n").alias("clean_text"),
            (chars(c["_good"]) / F.greatest(chars(c["_lines"]), F.lit(1))).alias("kept_share"),
        ),
    )
    m = c["measures"]
    failed = (m["n_words"] < rules.min_words) | (m["n_repeat_words"] > rules.max_repeated_share * m["n_words"])
    kept = ~failed & (m["kept_share"] >= rules.min_kept_share)
    out = out.withColumn(name["measures"], m.withField("base_failed", failed).withField("kept", kept))
    return out.select(*[f"`{x}`" for x in docs.columns], f"`{name['measures']}`")


def line_passes(line: Column, rules: LineRules = LineRules(), shared: Collection[int] = ()) -> Column:
    """Whether a line could stand in prose, whatever its neighbours.

    Fails: a line longer than a heading in which no sentence ends, a menu
    (separators between its entries), a line strewn with symbols or doubled
    exclamation marks, a short line with a boilerplate phrase, and a shared line.
    """
    n = F.length(line)
    ended = (n <= rules.max_heading_chars) | line.rlike(SENTENCE_END)
    menu = n - F.length(F.regexp_replace(line, "[|»›•·]", "")) > rules.max_separators
    symbols = n - F.length(F.regexp_replace(line, r"[#*$%&|<>]", "")) > rules.max_symbol_share * n
    shouted = n - F.length(F.regexp_replace(line, "!!", "")) > rules.max_symbol_share * n
    notice = (F.size(F.split(line, " ")) <= rules.max_notice_words) & line.rlike(f"(?i)(?:{'|'.join(BOILERPLATE)})")
    passes = ended & ~menu & ~symbols & ~shouted & ~notice
    return passes & ~_line_hash(line).isin(list(shared)) if shared else passes


def good_lines(lines: Column, rules: LineRules = LineRules(), shared: Collection[int] = ()) -> Column:
    """The ``lines`` that pass, without menus that have one entry per line."""
    entry = lambda x: (
        (F.length(x) <= rules.max_heading_chars) & (F.size(F.split(F.trim(x), " ")) <= rules.max_entry_words)
        & ~x.rlike(SENTENCE_END + r"\s*$")
    )
    # A letter per line: bad, entry or good. Entries of a long enough row become bad: the
    # first by what follows it, each other one by touching the match before it.
    marks = F.array_join(F.transform(lines, lambda x: F.when(~line_passes(x, rules, shared), "b").when(entry(x), "e").otherwise("g")), "")
    marks = F.regexp_replace(marks, rf"(?<=e)\Ge|e(?=e{{{rules.min_menu_lines - 1}}})", "b")
    judged = F.zip_with(lines, F.split(marks, ""), lambda x, m: F.when(m != "b", x))
    return F.filter(judged, lambda x: x.isNotNull())


def clean_documents(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """The documents that pass, with failing lines removed and ``n_chars`` counted anew.

    Null, empty and very short texts go; repeated rows are treated alike and stay.
    Reads ``docs`` twice: once to find the lines that many documents share.
    """
    out = document_measures(docs, "text", rules, shared_lines(docs, "text", rules))
    name = out.columns[-1]
    m = F.col(f"`{name}`")
    # explode() drops the failed ones. A plain filter, or one that the optimizer infers
    # from a deterministic explode(), would compute the measures a second time.
    keep = m["kept"] & (F.spark_partition_id() >= 0)
    out = out.withColumn(name, F.explode(F.when(keep, F.array(m))))
    new = {"text": m["clean_text"], "n_chars": F.length(m["clean_text"]).cast("long")}
    return out.select(*[new[c].alias(c) if c in new else F.col(f"`{c}`") for c in docs.columns])
