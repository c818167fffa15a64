"""Quality rules: a threshold table compiled into one projection.

Every rule is a measured ratio with a lower and an upper bound. ``measure``
adds the counts that the rules divide, ``apply_rules`` turns the table into
one boolean column. Both are plain column expressions: the text is split into
words once, nothing is shuffled, and no user function runs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from anemo.llm.tables import words_of

#: Frequent function words by language code. Texts in other languages need none.
STOP_WORDS = {
    "en": "the of and to in is that for it with as was on are be this by from at or an not have",
    "de": "der die das und den von zu mit sich des dem auf für ist im nicht ein eine als auch",
    "fr": "le la les de des et du un une en que qui dans pour pas sur au par est avec",
    "es": "el los las y que del se una por con no para su al lo como más",
    "it": "il di che è la per un una non sono con del della dei si gli nel alla più anche",
    "pt": "o os as de que do da em um uma para com não por mais dos das na se ao",
    "nl": "de het een en van ik te dat die in is niet zijn op aan met voor er maar ook",
    "pl": "w z na się nie że do to jest jak po ale od przez dla oraz był są tym które",
    "cs": "se na je že s z do v to jako pro ale by jsem jsou po tak který při nebo",
    "sv": "och att det som en på är av för med den till inte har ett om var jag från vid",
    "da": "og at det er en til på som af for med den der ikke har et om var jeg fra",
    "no": "og det er en til på som av for med den ikke har et om var jeg fra at ved",
    "fi": "ja on ei se että oli hän mutta ovat kun tai myös kuin joka mukaan sen jos niin olla ole",
    "hu": "a az és hogy nem is egy ez meg volt csak de ha mint már még el vagy azt ki",
    "ro": "și în de la a cu pe nu că este din un o care pentru mai sau fi au prin",
    "tr": "ve bir bu için ile de da çok daha gibi olarak olan ne var ama kadar sonra en her değil",
    "id": "yang dan di ini itu dengan untuk dari dalam tidak pada adalah ke akan juga oleh atau ada telah sebagai",
    "vi": "và của là có không được cho trong một các với này người những đã để từ khi cũng như",
}

#: Letters of the scripts in which these languages are written.
LATIN = "[A-Za-z\u00c0-\u024f]"

#: Letters of scripts without blanks between words: Thai to Khmer, kana, Chinese characters.
UNSPACED = r"[\x{e00}-\x{eff}\x{1000}-\x{109f}\x{1780}-\x{17ff}\x{3005}-\x{3007}\x{3040}-\x{30ff}\x{3400}-\x{4dbf}\x{4e00}-\x{9fff}\x{20000}-\x{3ffff}]"

#: Windows of this many words count as repeated text when they occur twice.
WINDOW = 3


@dataclass(frozen=True)
class Rule:
    """``low <= numerator / denominator <= high``; a missing bound is open, a zero denominator passes.

    A rule with ``langs`` is only for texts in these languages.
    """

    name: str
    numerator: str
    denominator: str
    low: float | None = None
    high: float | None = None
    langs: tuple[str, ...] | None = None

    def holds(self, lang: Column, latin: Column) -> Column:
        """``lang`` is the text's language code, or null; then ``latin`` tells whether its letters are Latin."""
        top, base = F.col(self.numerator), F.col(self.denominator)
        ok = F.lit(True)
        if self.low is not None:
            ok = ok & (top >= self.low * base)
        if self.high is not None:
            ok = ok & (top <= self.high * base)
        if self.langs is not None:
            ok = ok | ~F.when(lang.isNotNull(), lang.isin(*self.langs)).otherwise(latin)
        return ok


RULES = (
    Rule("mean word length", "word_chars", "n_words", 2.0, 14.0),
    Rule("symbols per word", "n_symbols", "n_words", None, 0.1),
    Rule("stop words per word", "n_stop_words", "n_words", 0.02, None, tuple(STOP_WORDS)),
    Rule("repeated lines", "n_dup_lines", "n_lines", None, 0.5),
    Rule("lines ending in an ellipsis", "n_ellipsis_lines", "n_lines", None, 0.3),
    Rule("lines starting with a bullet", "n_bullet_lines", "n_lines", None, 0.9),
)


def repeated_words(docs: DataFrame, words: str, into: str) -> DataFrame:
    """Add ``into``: words inside 3-word windows that occur at least twice in the text, the first included.

    Each window becomes one long: its hash, with the lowest bits replaced by the
    window's position (as many bits as the text's word count needs). Sorting these
    puts equal windows side by side, so a text of n words costs n log n; a text
    whose hashes all differ is not sorted. Each step is a column of its own so that
    nothing is computed again for every word.
    """
    word, code, start = F.col(words), F.col("_codes"), F.col("_starts")
    bits = F.length(F.bin(F.size(word)))
    shift = lambda name, value: F.call_function(name, value, F.col("_bits"))
    hashes = F.transform(word, lambda w, i: F.xxhash64(w, F.get(word, i + 1), F.get(word, i + 2)))
    coded = F.transform(F.col("_hashes"), lambda h, i: shift("shiftleft", shift("shiftright", h)).bitwiseOR(i.cast("long")))
    repeats = F.size(F.array_distinct("_hashes")) < F.size("_hashes")
    none = F.array().cast("array<bigint>")
    before = lambda k: F.get(code, k - 1)
    alike = lambda x, k: shift("shiftright", before(k).bitwiseXOR(x)) == 0
    marked = F.flatten(F.array_compact(F.transform(code, lambda x, k: F.when(alike(x, k), F.array(before(k), x)))))
    place = lambda x: x - shift("shiftleft", shift("shiftright", x))
    steps = F.transform(start, lambda s, k: F.least(F.lit(WINDOW), F.coalesce(s - F.get(start, k - 1), F.lit(WINDOW))))
    return (
        docs.withColumns({"_hashes": hashes, "_bits": bits})
        .withColumn("_codes", F.when(repeats, F.sort_array(coded)).otherwise(none))
        .withColumn("_starts", F.sort_array(F.array_distinct(F.transform(marked, place))))
        .withColumn(into, F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + step))
        .drop("_hashes", "_bits", "_codes", "_starts")
    )


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts that the rules use; all are longs and 0 for a null or blank text.

    n_words, word_chars (characters in words), n_symbols (``#*$%&|<>``),
    n_stop_words, n_lines (lines with a word), n_dup_lines (those
    equal to an earlier line), n_ellipsis_lines, n_bullet_lines, n_repeat_words.
    Columns of ``docs`` with these names are replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    split = docs.withColumns({"_words": words_of(F.col(text)), "_lines": F.filter(F.split(body, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))})
    lines, words = F.col("_lines"), F.col("_words")
    stop = list(dict.fromkeys(" ".join(STOP_WORDS.values()).split()))
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(body, F.lit("[#*$%&|<>]")),
        "n_stop_words": F.size(F.filter(words, lambda w: F.lower(w).isin(stop))),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_ellipsis_lines": F.size(F.filter(lines, lambda x: F.rtrim(x).endswith("...") | F.rtrim(x).endswith("…"))),
        "n_bullet_lines": F.size(F.filter(lines, lambda x: F.substring(F.ltrim(x), 1, 1).isin("•", "-", "*", "·"))),
    }
    counted = split.withColumns({name: value.cast("long") for name, value in counts.items()})
    whole = repeated_words(counted, "_words", "n_repeat_words").drop("_words", "_lines")
    measures = [*counts, "n_repeat_words"]
    # A filter on the counts would be pushed below the steps above and compute them again for
    # every word; it is not pushed below a generator.
    return whole.select(*[c for c in whole.columns if c not in measures], F.inline(F.array(F.struct(*measures))))


def apply_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text", min_words: int = 50) -> DataFrame:
    """Measure each document and add ``base_failed`` and ``kept``.

    base_failed: fewer than ``min_words`` words, or over half of the words in
    repeated windows. kept: not base_failed, and every rule of the table holds.
    A null, empty or blank text has no words and fails; equal rows get equal results.
    The language is taken from a column ``lang`` with two-letter codes ("en", "pt-BR").
    Where that says nothing, texts in Latin letters are taken for one of ``STOP_WORDS``.
    """
    measured = measure(docs, text)
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    label = F.lower(F.regexp_extract("lang", "^[A-Za-z]{2}(?=$|[-_])", 0)) if "lang" in docs.columns else F.lit("")
    lang = F.when(label != "", label)
    latin = 2 * F.regexp_count(F.col(text), F.lit(LATIN)) > F.regexp_count(F.col(text), F.lit(r"\p{L}"))
    verdict = F.lit(True)
    for rule in rules:
        verdict = verdict & rule.holds(lang, F.coalesce(latin, F.lit(False)))
    return measured.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & verdict)


def space_letters(text: Column) -> Column:
    """The text with a blank after every two letters of scripts without blanks, about the length of a word there."""
    pairs = F.regexp_replace(text, f"({UNSPACED}{{2}})(?={UNSPACED}{{2}})", "$1 ")
    return F.when(text.rlike(UNSPACED), pairs).otherwise(text)


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that the rules keep, with all their columns as they are, whatever their names.

    Texts in scripts without blanks between words are measured in words of two letters.
    """
    own = docs.withColumnsRenamed({name: f"_own_{name}" for name in docs.columns})
    lang = F.col("_own_lang") if "lang" in docs.columns else F.lit(None).cast("string")
    rated = apply_rules(own.withColumns({"_text": space_letters(F.col("_own_text")), "lang": lang}), text="_text")
    return rated.where("kept").select(*(F.col(f"_own_{name}").alias(name) for name in docs.columns))
