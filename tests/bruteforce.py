"""Plain-Python versions of the jobs, written straight from their definitions.

They run on small inputs collected to the test process and serve as the
independent answer the Spark jobs are compared with.  XML is parsed with the
standard library; a paragraph's child elements are kept as literal markup,
entities decoded, surrounding white space trimmed.
"""

from __future__ import annotations

import datetime as dt
import re
import xml.etree.ElementTree as ET
from collections import Counter, defaultdict

CONTRACTIONS = {"cannot": 3, "gimme": 3, "gonna": 3, "gotta": 3, "lemme": 3, "wanna": 3}


def current_rows(rows):
    """{file_path: (arrived_at, xml)} keeping the latest arrival."""
    out = {}
    for fp, xml, at in rows:
        if fp not in out or at > out[fp][0]:
            out[fp] = (at, xml)
    return out


def path_date(fp):
    m = re.match(r"^(\d{4})/(\d{2})/(\d{2})/", fp)
    if not m:
        return None
    try:
        return dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
    except ValueError:
        return None


def _markup(el):
    inner = (el.text or "") + "".join(_markup(c) for c in el)
    return f"<{el.tag}>{inner}</{el.tag}>" + (el.tail or "")


def paragraph_text(p):
    return ((p.text or "") + "".join(_markup(c) for c in p)).strip()


def parse(xml):
    """None when not well-formed, else the root element."""
    try:
        return ET.fromstring(xml.encode("utf-8"))
    except ET.ParseError:
        return None


def articles(root):
    """[(ordinal, [(class, [paragraphs])])] for each body.content in the document."""
    out = []
    for i, content in enumerate(root.iter("body.content")):
        blocks = [(b.get("class"), [paragraph_text(p) for p in b.findall("p")]) for b in content.findall("block")]
        out.append((i, blocks))
    return out


def headlines(root):
    """[(ordinal, hl1, hl2)] for each hedline in the document."""
    first = lambda h, tag: next((paragraph_text(x) for x in h.findall(tag)), None)
    return [(i, first(h, "hl1"), first(h, "hl2")) for i, h in enumerate(root.iter("hedline"))]


def first_paragraph(blocks):
    if not blocks or not blocks[-1][1]:
        return ""
    return blocks[-1][1][0]


def full_text(blocks):
    if not blocks:
        return ""
    return " ".join(blocks[-1][1])


def article_texts(rows, text="first_paragraph", year=None):
    """{(file_path, ordinal): (pub_date, text)} of current well-formed files."""
    pick = first_paragraph if text == "first_paragraph" else full_text
    out = {}
    for fp, (_at, xml) in current_rows(rows).items():
        if year is not None and not fp.startswith(f"{year}/"):
            continue
        root = parse(xml)
        if root is None:
            continue
        for ordinal, blocks in articles(root):
            out[(fp, ordinal)] = (path_date(fp), pick(blocks))
    return out


def letters_only(text):
    return re.sub(r"[^a-zA-Z]", " ", text or "")


def split_tokens(text):
    return letters_only(text).split(" ")


def word_tokens(text):
    out = []
    for w in re.findall(r"[a-zA-Z]+", letters_only(text)):
        cut = CONTRACTIONS.get(w.lower())
        if cut:
            out.extend([w[:cut], w[cut:]])
        else:
            out.append(w)
    return out


def remove_stopwords(tokens, stops):
    stops = {s.lower() for s in stops}
    return [t for t in tokens if t.lower() not in stops]


def tag(t):
    return t if t.islower() else "zzz_" + t.lower()


def ngrams(tokens, prefix, max_n=5):
    out = []
    for n in range(2, max_n + 1):
        for i in range(len(tokens) - n + 1):
            out.append(prefix + "_".join(tokens[i : i + n]))
    return out


def standard_terms(text, stops, max_n=5):
    t = remove_stopwords(word_tokens(text), stops)
    caps = ["zzz_" + w.lower() for w in t if not w.islower()]
    low = [w for w in t if w.islower()]
    return caps + low + ngrams([w.lower() for w in t], "zzz_", max_n)


def raw_terms(text, max_n=5):
    s = split_tokens(text)
    return s + ngrams(s, "zzz", max_n)


def tagged_terms(text, max_n=5):
    g = [tag(w) for w in word_tokens(text)]
    return g + ngrams(g, "zzz", max_n)


def mentions(text, keywords):
    toks = set(letters_only(text).lower().split(" "))
    return any(k.lower() in toks for k in keywords)


def mentions_phrase(text, keywords):
    words = letters_only(text).lower().split()
    for k in keywords:
        kw = letters_only(k).lower().split()
        if not kw:
            continue
        for i in range(len(words) - len(kw) + 1):
            if words[i : i + len(kw)] == kw:
                return True
    return False


def vocab_ids(vocab_rows):
    ids = {}
    for pos, term in sorted(vocab_rows):
        ids.setdefault(term, pos)
    return ids


def topic_mix(terms, ids, weights, topics, shift=0):
    """Shares per topic (None when nothing is known or a shifted row is missing)."""
    counts = Counter(ids[t] for t in terms if t in ids)
    if not counts:
        return {t: None for t in topics}
    if shift and any((w + shift) not in weights for w in counts):
        return {t: None for t in topics}
    scores = {t: sum(n * weights.get(w + shift, {}).get(t, 0.0) for w, n in counts.items()) for t in topics}
    total = sum(scores.values())
    return {t: (scores[t] / total if total else None) for t in topics}


def matrix(weight_rows):
    m = defaultdict(dict)
    for term_id, topic, weight in weight_rows:
        m[term_id][topic] = weight
    return m


def docword(lines_rows, has_header=True):
    """(triples {(file, doc0, word0): n}, bad {(file, line_no)}, header {file: (d, v, e)})."""

    def integer(s):
        return int(s) if s is not None and re.fullmatch(r"[+-]?[0-9]+", s) else None

    by_file = defaultdict(dict)
    for f, no, line in lines_rows:
        by_file[f][no] = line
    header, triples, bad = {}, defaultdict(float), set()
    for f, lines in by_file.items():
        vals = [integer(lines[i].strip()) if i in lines else None for i in (1, 2, 3)]
        header[f] = tuple(vals)
        v = vals[1]
        for no, line in lines.items():
            if has_header and no <= 3:
                continue
            s = line.strip()
            if s == "":
                continue
            parts = s.split(" ")
            ok = len(parts) >= 3
            if ok:
                d, w = integer(parts[0]), integer(parts[1])
                ok = d is not None and w is not None and d >= 1 and v is not None and 1 <= w <= v
                ok = ok and re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", parts[2]) is not None
            if ok:
                triples[(f, d - 1, w - 1)] += float(parts[2])
            else:
                bad.add((f, no))
    return dict(triples), bad, header
