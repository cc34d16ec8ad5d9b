"""Small invented documents for the tests of the corpus operators, odd ones included."""

from __future__ import annotations

import random
import re

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, id string, line int, size int"

WORDS = {"en": "the of and harbour window garden silver morning travel stone river letter under simple yellow".split(),
         "de": "der die und hafen fenster garten silbern morgen reise stein fluss brief unter einfach gelb".split()}


def sentence(rng: random.Random, n: int, lang: str = "en") -> str:
    """Made-up prose: words of the list with a random ending, so that few runs repeat."""
    return " ".join(rng.choice(WORDS[lang]) + rng.choice(["", "", "a", "en", "is", "or"]) for _ in range(n))


def documents() -> list[tuple]:
    """Texts with exact and near copies, shared lines, nulls, repeated rows and repeated ids."""
    rng = random.Random(7)
    texts: list[str | None] = ["\n".join(sentence(rng, 30, lang) for _ in range(4)) for lang in ("en", "de") * 10]
    base = texts[0].split(" ")
    for k in range(12):  # near copies: one or two words of the first text replaced
        copy = list(base)
        copy[7 * k + 3] = f"other{k}"
        if k % 3 == 0:
            copy[100 - k] = f"more{k}"
        texts.append(" ".join(copy))
    texts += [texts[1]] * 5 + [texts[2].upper(), texts[3] + "\n" + texts[4].split("\n")[0]]
    texts += [None, None, "", " \n\t ", "one", "one", "One two", "one two three", "漢字 😀 ñ x\x1cy", "a " * 300, sentence(rng, 4000)]
    rows = [(i, t, ("en", "de", None)[i % 3], ("a", "b", None, "ä", "Z")[i % 5], len(t or ""), "k", "x", 1, 2) for i, t in enumerate(texts)]
    rows.append(rows[5])  # a repeated row
    rows.append((6, "another text of document six, with enough words to count", "en", "a", 10, "k", "x", 1, 2))
    rows.append((None, texts[1], None, None, None, None, None, None, None))
    return rows


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


class Groups:
    """A plain union-find."""

    def __init__(self):
        self.up: dict = {}

    def find(self, x):
        while self.up.setdefault(x, x) != x:
            x = self.up[x]
        return x

    def join(self, x, y):
        x, y = sorted((self.find(x), self.find(y)))
        self.up[y] = x
