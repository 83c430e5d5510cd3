import hashlib
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from loadgrid.llm import quality_rules, secret_scan


def measures(text):
    ws = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(zip(ws, ws[1:], ws[2:]))
    covered = {k for i, w in enumerate(zip(ws, ws[1:], ws[2:])) if windows[w] > 1 for k in (i, i + 1, i + 2)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (
        len(ws), sum(map(len, ws)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered),
        len(ws) < 50 or 100 * len(covered) > 50 * len(ws),
    )


def test_repeats_are_found_between_windows_of_similar_hashes(spark):
    # The hashes of "p q 348954" and "p q 1546136" differ in their last 24 bits only.
    docs = spark.createDataFrame([("p q 348954 p q 1546136 p q 348954",)], "text string")
    assert quality_rules.document_measures(docs).first().measures.n_repeat_words == 6


def known_spans(text):
    assign = r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found = [(m.start(), 0, m.end()) for m in re.finditer(assign, text, re.I | re.A) if len(m[1]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found)


def test_models_tell_random_strings_from_words(spark):
    # Random strings are digests of numbers; ordinary ones are made of common syllables.
    digest = lambda i: hashlib.sha256(str(i).encode()).hexdigest()
    syllables = ["get", "user", "name", "from", "list", "item", "count", "index", "file", "path"]
    plain = lambda i: "".join(syllables[(i * k + k) % 10] for k in (1, 3, 7, 9, 2, 4))
    rows = [(digest(i), True) for i in range(60)] + [(plain(i), False) for i in range(60)]
    ratios = secret_scan.log_ratios(spark.createDataFrame(rows, "value string, secret boolean"))
    held_out = spark.createDataFrame(
        [(digest(i)[:32], True) for i in range(100, 200)] + [(plain(i).title(), False) for i in range(3, 10)]
        + [(plain(i), False) for i in range(100, 200)], "value string, secret boolean",
    )
    found = held_out.select("secret", (secret_scan.mean_ratio(F.col("value"), ratios) >= secret_scan.MIN_RATIO).alias("found")).collect()
    assert sum(r.secret == r.found for r in found) >= 0.97 * len(found)


def test_texts_with_very_many_secrets(spark):
    # Made-up hex strings and tokens, some of which overlap each other.
    rng = random.Random(4)
    part = lambda: "".join(rng.choice("0123456789abcdef") for _ in range(rng.choice([5, 22, 30]))) + rng.choice([" ", "Z", " token=", "\n", "é"])
    text = "".join(part() for _ in range(3000))
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    r = secret_scan.find_secrets(docs, [1.0] * secret_scan.SYMBOLS**2).first()
    known = known_spans(text)
    tokens = [(m.start(), 3, m.end()) for m in re.finditer(secret_scan.TOKEN, text)]
    apart = [t for t in tokens if not any(a < t[2] and t[0] < b for a, _, b in known)]
    assert len(known) > 1000 and len(apart) > 100
    assert [tuple(s) for s in r.known] == known and [tuple(s) for s in r.spans] == sorted([*known, *apart])


def prose(name, lines=12):
    """Sentences that have no three words in common."""
    return "\n".join(" ".join(f"{name}{i}x{k}" for k in range(9)) + "." for i in range(lines))


PROSE = prose("word")


def cleaned(spark, *texts):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    return {r.doc_id: r.text for r in quality_rules.clean_documents(docs).collect()}


def test_menus_with_an_entry_per_line_go(spark):
    entries = "\n".join(f"Entry {i}" for i in range(9))
    few = "\n".join(f"Part {i}" for i in range(5))
    alone = "\n".join(f"Entry {i}" for i in range(200))
    more = prose("more")
    got = cleaned(spark, f"{entries}\n{PROSE}", f"{PROSE}\n{entries}\n{more}", f"{few}\n{PROSE}", alone, f"A heading\n\n{PROSE}\nno end")
    assert got == {0: PROSE, 1: f"{PROSE}\n{more}", 2: f"{few}\n{PROSE}", 4: f"A heading\n{PROSE}\nno end"}


def test_lines_are_judged_by_sentences_and_notices(spark):
    # Invented notices, and word lists in which no sentence ends.
    listing = ", ".join(f"item{i}" for i in range(30))
    version = "Since version 2.0 of it came " + " ".join(f"part{i}" for i in range(20))
    notices = "Alle Rechte vorbehalten.\nDiese Seite verwendet Cookies, um Inhalte zu zeigen.\nCe site utilise des cookies."
    assert cleaned(spark, f"{listing}\n{PROSE}\n{notices}\n{version}")[0] == PROSE


def test_lines_that_many_documents_share_go_but_copies_stay(spark):
    notice = "Diese Zeile steht unter jedem Beitrag."
    copies = [prose("copy").replace("copy3x", f"other{i % 3}x") for i in range(60)]
    got = cleaned(spark, *[f"{prose(f'own{k}')}\n{notice}" for k in range(25)], *copies)
    assert [got[k] for k in range(25)] == [prose(f"own{k}") for k in range(25)]
    assert [got[25 + i] for i in range(60)] == copies
