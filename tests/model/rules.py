"""Deliberately simple reference implementations of scalar normalization, matching and parsing."""

import re
import unicodedata
from datetime import date, datetime, timezone
from functools import cache
from itertools import permutations
from urllib.parse import quote, urljoin

NOW = datetime(2025, 1, 8, 12, tzinfo=timezone.utc)
SITE_ROOT = "https://joueurs.example"
NEEDS_REVIEW = "A verifier"
RETIRED = "Fin de carrière"

MONTHS = "janvier février mars avril mai juin juillet août septembre octobre novembre décembre"
MONTHS = MONTHS.split()
SHORT_MONTHS = {
    "janv.": 1,
    "févr.": 2,
    "avr.": 4,
    "juil.": 7,
    "sept.": 9,
    "oct.": 10,
    "nov.": 11,
    "déc.": 12,
}
ENGLISH_MONTHS = "jan feb mar apr may jun jul aug sep oct nov dec".split()


@cache
def key(name):
    if name is None:
        return ""
    decomposed = unicodedata.normalize("NFD", re.sub("[æÆ]", "ae", name))
    chars = [
        c
        for c in decomposed
        if c.isspace() or c == "-" or (c.isascii() and c.isalnum())
    ]
    return "".join(chars).lower().strip().replace("-", " ")


def words(name):
    return set(key(name).split())


def is_short_name(name):
    return len(name.strip()) < 7


def surname_first(name):
    tokens = (name or "").split()
    split_at = -2 if len(tokens) > 2 else -1
    return (
        " ".join(tokens[split_at:]).upper() + " " + " ".join(tokens[:split_at])
        if tokens
        else None
    )


def backwards(name):
    return " ".join(reversed((name or "").split()))


def capitals_first(name):
    tokens = (name or "").split()
    for token in filter(str.isupper, tokens):
        tokens.remove(token)
        return token + " " + " ".join(tokens)
    return name


def variants(name):
    tokens = name.split()
    sizes = range(1, (len(tokens) if len(tokens) <= 6 else 2) + 1)
    perms = [perm for size in sizes for perm in permutations(range(len(tokens)), size)]
    perms.sort(key=lambda perm: (len(perm), sorted(perm), perm))
    queries = [name] + [" ".join(tokens[i] for i in perm) for perm in perms]
    return list(dict.fromkeys(queries + [key(query) for query in queries]))


def variant_rank(name, text):
    """Return the sort key of `text` among a name key's variants (no length cap), or None."""
    unused_tokens, positions = name.split(), []
    for token in text.split(" "):
        if token in unused_tokens:
            positions.append(unused_tokens.index(token))
            unused_tokens[positions[-1]] = None
    if text == name:
        return (0,)
    if len(positions) == len(text.split(" ")):
        return 1, len(positions), sorted(positions), positions
    return (2,) if text == key(name) else None


def search_url(text):
    return f"{SITE_ROOT}/recherche?query={quote(text)}"


def link(href):
    return href if re.match(r"\w+://", href or "") else urljoin(SITE_ROOT, href or "")


def lcs_length(a, b):
    """Return the longest common subsequence length using bit-parallel dynamic programming."""
    char_masks = {}
    for i, char in enumerate(a):
        char_masks[char] = char_masks.get(char, 0) | 1 << i
    row = 0
    for char in b:
        mask = char_masks.get(char, 0) | row
        row = mask & (mask ^ (mask - (row << 1 | 1)))
    return row.bit_count()


def similarity_ratio(a, b):
    return 200 * lcs_length(a, b) / (len(a) + len(b)) if a and b else 0.0


def sort_score(a, b):
    return similarity_ratio(" ".join(sorted(a.split())), " ".join(sorted(b.split())))


def partial_score(a, b):
    return max(
        similarity_ratio(shorter, longer[max(start, 0) : start + len(shorter)])
        for shorter, longer in ((a, b), (b, a))
        if len(shorter) <= len(longer)
        for start in range(1 - len(shorter), len(longer))
    )


def set_score(a, b):
    tokens_a = set(a.split())
    tokens_b = set(b.split())
    intersection = sorted(tokens_a & tokens_b)
    common, combined_a, combined_b = (
        " ".join(intersection + sorted(diff))
        for diff in (set(), tokens_a - tokens_b, tokens_b - tokens_a)
    )
    return max(
        similarity_ratio(common, combined_a),
        similarity_ratio(common, combined_b),
        similarity_ratio(combined_a, combined_b),
    )


@cache
def key_scores(a, b):
    if not a.split() or not b.split():
        return 0.0, 0.0, 0.0, 0.0
    scores = sort_score(a, b), partial_score(a, b), set_score(a, b)
    return *scores, max(scores)


def similarity_scores(name, other):
    return (None,) * 4 if None in (name, other) else key_scores(key(name), key(other))


def score(name, other):
    return key_scores(key(name), key(other))[3]


def amount(text):
    match = re.search(r"([0-9]+)(?:,([0-9]+))?\s*(K|mio\.)", text or "")
    return (
        float(f"{match[1]}.{match[2] or 0}") / {"K": 1000}.get(match[3], 1)
        if match
        else 0.0
    )


def status_and_value(row):
    if RETIRED in (row.status_text or ""):
        return RETIRED, -1.0
    return "actif", amount(row.value_text)


def number(text):
    return float(text) if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text or "") else None


_DATE_FIELD_PATTERNS = {
    "D": "(?P<d>[0-9]{1,2})",
    "M": "(?P<m>[0-9]{1,2})",
    "Y": "(?P<y>[0-9]{4})",
}
_MONTH_NUMBERS = {text: n for n in range(1, 13) for text in (str(n), f"{n:02d}")}
_STRICT_DATE_FORMATS = [
    ("D (?P<m>.+) Y", {month: n for n, month in enumerate(MONTHS, 1)}),
    ("D-(?P<m>.+)-Y", {month: n for n, month in enumerate(ENGLISH_MONTHS, 1)}),
    *(
        (fmt, _MONTH_NUMBERS)
        for fmt in r"D/M/Y Y-M-D D-M-Y M/D/Y Y/M/D D\s+M\s+Y D\.M\.Y".split()
    ),
]
_LENIENT_DATE_FORMATS = [
    ("D (?P<m>.+) Y", SHORT_MONTHS),
    (
        "Y-(?P<m>[0-9]{2})-(?P<d>[0-9]{2}) ([01][0-9]|2[0-3])(:[0-5][0-9]){2}",
        _MONTH_NUMBERS,
    ),
]


@cache
def read_date(text, lenient=True):
    for fmt, months in _STRICT_DATE_FORMATS + (
        _LENIENT_DATE_FORMATS if lenient else []
    ):
        pattern = "".join(_DATE_FIELD_PATTERNS.get(char, char) for char in fmt)
        match = re.fullmatch(pattern, (text or "").strip())
        if match and match["m"].lower() in months:
            try:
                return date(
                    int(match["y"]), months[match["m"].lower()], int(match["d"])
                )
            except ValueError:
                continue
    return None


def standardize_date(text):
    parsed = read_date(text, lenient=False)
    return parsed and f"{parsed.day} {MONTHS[parsed.month - 1]} {parsed.year:04d}"


def age(dob, as_of):
    return as_of.year - dob.year - ((as_of.month, as_of.day) < (dob.month, dob.day))
