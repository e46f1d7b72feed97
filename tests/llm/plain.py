"""Plain Python versions of corpus rules, to compare the operators with."""

import re
from collections import Counter
from itertools import permutations

BLANKS = re.compile(r"[^\x20\x09-\x0D]+")
ALPHANUMERIC = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def ascii_lower(text):
    return re.sub("[A-Z]+", lambda m: m.group().lower(), text or "")


def benchmark_hits(text, items):
    """(words, words inside shared windows, ids of the items with such windows as strings)."""
    words = ALPHANUMERIC.findall(ascii_lower(text))
    hit, found = set(), set()
    for item_id, item in items:
        own = ALPHANUMERIC.findall(ascii_lower(item))
        size = min(10, len(own))
        windows = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in windows:
                hit.update(range(i, i + size))
                if item_id is not None:
                    found.add(str(item_id))
    return len(words), len(hit), sorted(found)


def edits(word, alphabet):
    """All words one inserted, deleted or replaced letter away."""
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    out = {a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in alphabet}
    return (out | {a + c + b[1:] for a, b in cuts if b for c in alphabet}) - {word}


def variants(counts, times=5):
    """word -> (form, root, n, n_near, form_n)."""
    alphabet = set("".join(counts))
    near = {w: sorted((-counts[x], x) for x in edits(w, alphabet) & counts.keys()) for w in counts}
    form = {w: x[0][1] if x and -x[0][0] >= times * counts[w] else None for w, x in near.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    return {w: (form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in counts}


def filter_orders(rows):
    """Every order of the filters A to E applied one after another to (doc_id, part, text, good, toxic)."""
    first = {}
    for doc_id, _, text, _, _ in rows:
        first[text or ""] = min(doc_id, first.get(text or "", doc_id))
    docs = []
    for doc_id, part, text, good, toxic in rows:
        text = text or ""
        words = BLANKS.findall(text)
        fails = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": doc_id > first[text],
        }
        docs.append((part or "", {f for f, failed in fails.items() if failed}, good, toxic))
    out = {}
    removed_ever = Counter()
    for order in permutations("ABCDE"):
        gone = set()
        for step, f in enumerate(order, 1):
            failing = [i for i, d in enumerate(docs) if f in d[1]]
            now = [i for i in failing if i not in gone]
            for part in {d[0] for d in docs}:
                mine = [i for i in now if docs[i][0] == part]
                removed_ever[part, f] += len(mine)
                out[part, "".join(order), step] = [
                    sum(d[0] == part for i, d in enumerate(docs) if i not in gone) - len(mine),
                    len(mine),
                    sum(docs[i][0] == part for i in failing) - len(mine),
                    sum(d[0] == part and d[1] == {f} for d in docs),
                    sum(docs[i][2] for i in mine),
                    sum(docs[i][3] for i in mine),
                ]
            gone.update(now)
    return {(part, order, step): (*v, removed_ever[part, order[step - 1]]) for (part, order, step), v in out.items()}


def _luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def _digits(text):
    return re.sub("[^0-9]", "", text)


# kind: (pattern, whether a match counts)
CREDENTIALS = {
    "assign": (
        r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        lambda m: len(m[1]) >= 6,
    ),
    "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
    "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 24),
}
PERSONAL = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(_digits(m[0])) <= 19 and _luhn(_digits(m[0]))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(_digits(m[0])) <= 15),
}


def spans(text, kinds):
    """(kind, start, end) of every match that counts, by kind as listed and then by start."""
    return [(k, m.start(), m.end()) for k, (p, counts) in kinds.items() for m in re.finditer(p, text or "") if counts(m)]


def written(found):
    return ",".join(f"{k}:{a}:{b}" for k, a, b in found)


def url_rule(url, rules):
    """(host, path, longest fitting rule, its verdict)."""
    _, scheme, rest = (url or "").partition("://")
    host, path = re.match(r"([^/?#]*)([^?#]*)", rest).groups() if scheme else ("", "")
    host = ascii_lower(host)
    fitting = [(len(h + p), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return host, path, *(max(fitting)[1:] if fitting else (None, None))


def raked(cells, powers, sweeps):
    """Weights of ``cells`` {(value, ...): tokens} whose sums follow tempered shares in each dimension."""
    weights = dict.fromkeys(cells, 1.0)
    for _ in range(sweeps):
        for i, power in enumerate(powers):
            all_tokens, now = Counter(), Counter()
            for cell, tokens in cells.items():
                all_tokens[cell[i]] += tokens
                now[cell[i]] += tokens * weights[cell]
            weights = {c: w * all_tokens[c[i]] ** power / now[c[i]] for c, w in weights.items()}
    return weights
