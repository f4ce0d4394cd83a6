from collections import Counter

from custodian.llm import quality
from tests.llm.rows import WORDS, by_id, empty, frame, prose


def plain(text):
    text = text or ""
    words = WORDS.findall(text)

    def covered(n):
        seen = Counter(tuple(words[k : k + n]) for k in range(len(words) - n + 1))
        return {j for k in range(len(words) - n + 1) if seen[tuple(words[k : k + n])] > 1 for j in range(k, k + n)}

    earlier, dup = set(), 0
    for line in text.split("\n"):
        if WORDS.search(line):
            dup += line in earlier
            earlier.add(line)
    chars = sum(map(len, words))
    share = {n: sum(len(words[k]) for k in covered(n)) / max(1, chars) for n in quality.MAX_NGRAM_SHARE}
    return len(words), chars, sum(c in "#*$%&|<>" for c in text), dup, len(covered(3)), share


def test_counts_match_plain_python(spark):
    texts = [prose(k, 30 * k, vocabulary=3) for k in range(12)]
    texts += [None, "", "\n\n", "a", "a a a a", "x y z\nx y z\n x y z\nx y z", "a#b $$ |\néè \U0001f600 %&<>*", prose(3, 500), prose(4, 60) * 3]
    got = by_id(quality.judge(quality.repetition(frame(spark, texts))))
    for i, text in enumerate(texts):
        n, chars, symbols, lines, repeated, share = plain(text)
        row = got[i]
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) == (n, chars, symbols, lines, repeated)
        assert all(abs(row[f"share_{k}"] - v) < 1e-9 for k, v in share.items())
        assert row["base_failed"] == (n < 50 or 100 * repeated > 50 * n)
    assert got[len(texts) - 2]["kept"] and not got[len(texts) - 1]["kept"]


def test_empty_table(spark):
    assert quality.repetition(empty(spark)).count() == 0
