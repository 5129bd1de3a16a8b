"""Small invented corpora with odd rows for the training-data operators."""

import random

SYLLABLES = "an ber cho dil eva fon gri hul ist jor kel mun".split()
#: Columns whose names the operators use themselves.
SCHEMA = "doc_id long, text string, source string, document string, size long, kept string"


def words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n)]


def text(seed: int, n: int, line: int = 12) -> str:
    found = words(seed, n)
    return "\n".join(" ".join(found[i:i + line]) for i in range(0, n, line))


def edited(seed: int, n: int, changes: list[int]) -> str:
    """text(seed, n) with other words at the given places."""
    found = words(seed, n)
    for i in changes:
        found[i] = f"other{i}"
    return "\n".join(" ".join(found[i:i + 12]) for i in range(0, n, 12))


def odd_documents() -> list[tuple]:
    rows = [(k, text(k, 30 + k), f"s{k % 3}") for k in range(10, 30)]
    rows += [(1, None, "s1"), (2, "", None), (3, "  \n\t", "s2"), (4, "two words", None),
             (5, "Two Words", "s0"), (6, text(11, 41), "s0"),           # a copy of document 11
             (7, edited(12, 42, [3]), "s1"), (8, edited(12, 42, [3, 30]), "s1"),
             (9, text(99, 6000), "s2"), (9, text(99, 6000), "s2"),      # one row twice
             (None, text(13, 43), "s1"), (40, "naïve Ünïcode words, 12 # 日本語", "s2"),
             (41, "same words here again now " * 8, "s0"), (42, "<|endoftext|> & 'tis", "s0")]
    return [(*row, "x", 7, "no") for row in rows]
