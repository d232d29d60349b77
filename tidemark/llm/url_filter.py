"""Judge page addresses by host and path rules and by a weighted vocabulary.

Strict terms reject an address on their own; soft terms reject it once the weights of the
distinct ones found reach a threshold. One Aho-Corasick pass finds all terms. A hit counts only
where no letter or digit stands on either side, so ``sex`` is not found in ``essex``. Rules
name a host with its subdomains and the beginning of a path; the longest that fits decides, and
the vocabulary judges only addresses without one.

A null address, or one without ``://``, has an empty host and path, fits no rule and is allowed
unless its text holds listed terms. Repeated rows are judged alike, and other columns stay.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STRICT_TERMS = (
    "adult", "camgirls", "casino", "escorts", "hentai", "malware", "milf", "phishing", "porn", "porno",
    "pornhub", "ransomware", "spam", "viagra", "warez", "xxx",
)
SOFT_TERMS = {
    "bet": 1, "bets": 1, "betting": 1, "bonus": 1, "cheap": 1, "cialis": 1, "crack": 1, "dating": 1,
    "deals": 1, "free": 1, "hot": 1, "jackpot": 1, "keygen": 1, "loan": 1, "loans": 1, "nude": 1,
    "payday": 1, "pharmacy": 1, "pills": 1, "poker": 1, "replica": 1, "sex": 1, "sexy": 1, "slots": 1,
    "teen": 1, "torrent": 1, "win": 1,
}
SOFT_LIMIT = 2
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}

_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
_PARTS = re.compile(r"://([^/?#]*)([^?#]*)", re.DOTALL)
RESULT = "host string, path string, rule string, verdict string, strict_hits int, soft_weight double"


def split_url(url: str | None) -> tuple[str, str]:
    """Lower-cased host and path; both empty if the address is null or has no ``://``."""
    found = _PARTS.search(url or "")
    return (found[1].translate(_LOWER), found[2]) if found else ("", "")


class UrlJudge:
    def __init__(self, rules: Mapping[str, str], strict, soft: Mapping[str, float], soft_limit: float):
        import ahocorasick

        self._terms = ahocorasick.Automaton()
        for term, weight in {**soft, **dict.fromkeys(strict, None)}.items():
            self._terms.add_word(term.lower(), (term, weight))
        self._terms.make_automaton()
        self._soft_limit = soft_limit
        self._rules: dict[str, list[tuple[str, str, str]]] = {}
        for rule, verdict in sorted(rules.items(), key=lambda r: -len(r[0])):
            host, slash, path = rule.partition("/")
            self._rules.setdefault(host, []).append((slash + path, rule, verdict))

    def rule(self, host: str, path: str) -> tuple[str, str] | None:
        """The longest rule for this host, or a domain that it belongs to, and this path."""
        best, domain = None, host
        while domain:
            for start, rule, verdict in self._rules.get(domain, ()):
                if path.startswith(start):
                    if best is None or len(rule) > len(best[0]):
                        best = rule, verdict
                    break
            domain = domain.partition(".")[2]
        return best

    def terms(self, url: str) -> tuple[int, float]:
        """Distinct strict terms, and the summed weight of distinct soft terms."""
        text, found = url.translate(_LOWER), {}
        for last, (term, weight) in self._terms.iter(text):
            first = last - len(term)
            if not (text[last + 1: last + 2].isalnum() or first >= 0 and text[first].isalnum()):
                found[term] = weight
        strict = sum(w is None for w in found.values())
        return strict, float(sum(w for w in found.values() if w is not None))

    def judge(self, url: str | None) -> tuple:
        host, path = split_url(url)
        strict, soft = self.terms(url or "")
        rule, verdict = self.rule(host, path) or (None, None)
        if verdict is None:
            verdict = "block" if strict or soft >= self._soft_limit else "allow"
        return host, path, rule, verdict, strict, soft


def judge_urls(pages: DataFrame, url: str = "url", rules: Mapping[str, str] = RULES, strict=STRICT_TERMS,
               soft: Mapping[str, float] = SOFT_TERMS, soft_limit: float = SOFT_LIMIT,
               into: str = "url_check") -> DataFrame:
    """Add a struct column ``into`` with host, path, rule, verdict and term counts."""

    @F.pandas_udf(RESULT)
    def check(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        judge = UrlJudge(rules, strict, soft, soft_limit)
        for urls in batches:
            yield pd.DataFrame([judge.judge(u) for u in urls],
                               columns=["host", "path", "rule", "verdict", "strict_hits", "soft_weight"])

    return pages.withColumn(into, check(F.col(url)))
