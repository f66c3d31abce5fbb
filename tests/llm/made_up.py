"""Documents made up for the tests: random words, copies, edits and odd rows."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(rng, n):
    return ["".join(rng.choice("abcdefghijklmnoprstu") for _ in range(rng.randint(2, 8))) for _ in range(n)]


def groups(pairs, n):
    """Smallest index reachable from each of n nodes."""
    top = list(range(n))

    def find(x):
        while top[x] != x:
            top[x] = top[top[x]]
            x = top[x]
        return x

    for a, b in pairs:
        a, b = find(a), find(b)
        top[max(a, b)] = min(a, b)
    return [find(i) for i in range(n)]


def documents(seed=3, plain=40, copies=6, edits=25):
    """(doc_id, text, lang, source, n_chars): plain texts, exact copies, near copies, and odd texts."""
    rng = random.Random(seed)
    texts = [" ".join(words(rng, rng.randint(5, 400))) for _ in range(plain)]
    base = words(rng, 1_200)
    texts += [" ".join(base)] * copies
    for _ in range(edits):
        other = list(base)
        for _ in range(rng.randint(1, 4)):
            other[rng.randrange(len(other))] = "changed" + str(rng.randrange(99))
        texts.append(" ".join(other))
    texts += [None, "", " \n\t ", "One", "two Words", "É à ü ß 漢字 🙂", "x " * 6_000, "a\r\n\r\nb  c   d ", "\x1c odd \x85 spaces"]
    rng.shuffle(texts)
    return [(3 * k + 1, t, "en", rng.choice(["web", "web", "web", "Books", "é", None]), len(t or "")) for k, t in enumerate(texts)]
