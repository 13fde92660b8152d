"""Judge urls by a list of allowed and blocked sites.

A rule is a host and the start of a path, such as ``example.org/es/``. It fits the host
and its subdomains where the url's path starts with the rule's; of several rules the
longest wins, then the one with the longer host. The rules lie in one file, sorted by
64-bit xxhash, that executors map into memory: a list of many millions costs no memory
of its own, and all workers of a machine share its pages. Each url probes the few keys
it can fit by binary search, a whole batch at once, and the stored string confirms a hit.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pesoflow.llm.shared import file_system, shared_folder

_LOWER = {c: c + 32 for c in range(65, 91)}
_JUDGED = pa.struct([(name, pa.string()) for name in ("host", "path", "rule", "verdict")])


def site_of(url: str | None) -> tuple[str, str]:
    """Host (A-Z in lower case) and path of a url; both empty if it has no ``://``."""
    rest = (url or "").partition("://")[2].partition("#")[0].partition("?")[0]
    host, slash, path = rest.partition("/")
    return host.translate(_LOWER), slash + path


class DigestArray:
    """Sorted 64-bit keys of strings, each with its string and one byte of value.

    File layout: four 64-bit numbers (keys, bytes of text, path lengths, host lengths), then
    the keys, the ends of the strings, the lengths of paths and of hosts that occur, the
    values and the strings.
    """

    def __init__(self, path: str):
        self._data = data = np.memmap(path, np.uint8, "r")
        n, size, paths, hosts = (int(x) for x in data[:32].view("<u8"))
        ends = np.cumsum([32, 8 * n, 8 * n, 8 * paths, 8 * hosts, n, size])
        keys, stops, path_lengths, host_lengths, values, text = (data[a:b] for a, b in pairwise(ends))
        self.keys, self._stops = keys.view("<u8"), stops.view("<u8")
        self.path_lengths, self.host_lengths = path_lengths.view("<u8").tolist(), host_lengths.view("<u8").tolist()
        self._values, self._text = values, text

    @staticmethod
    def dump(rules: Iterable[tuple[str, str, bool]]) -> bytes:
        """The file's content for (host, path, allowed) rules; of repeated rules a blocking one counts."""
        allowed: dict[bytes, bool] = {}
        path_lengths, host_lengths = set(), set()
        for host, path, allow in rules:
            name = f"{host}{path}".encode()
            allowed[name] = allow and allowed.get(name, True)
            path_lengths.add(len(path))
            host_lengths.add(len(host))
        digests = np.array([xxhash.xxh64_intdigest(s) for s in allowed], "<u8")
        order = np.argsort(digests)
        names = list(allowed)
        names = [names[i] for i in order]
        parts = [
            np.array([len(names), sum(map(len, names)), len(path_lengths), len(host_lengths)], "<u8"),
            digests[order],
            np.cumsum([len(s) for s in names], dtype="<u8"),
            *(np.array(sorted(lengths, reverse=True), "<u8") for lengths in (path_lengths, host_lengths)),
            np.array([allowed[s] for s in names], np.uint8),
        ]
        return b"".join([*(p.tobytes() for p in parts), *names])

    def lookup(self, names: list[bytes]) -> list[bool | None]:
        """The value of each string, None for strings that aren't in the array."""
        wanted = np.array([xxhash.xxh64_intdigest(s) for s in names], "<u8")
        first = np.searchsorted(self.keys, wanted)
        found: list[bool | None] = [None] * len(names)
        near = np.minimum(first, max(0, len(self.keys) - 1))
        for k in np.flatnonzero(self.keys[near] == wanted).tolist() if len(self.keys) else ():
            at = int(first[k])
            while at < len(self.keys) and self.keys[at] == wanted[k]:
                start = int(self._stops[at - 1]) if at else 0
                if self._text[start : int(self._stops[at])].tobytes() == names[k]:
                    found[k] = bool(self._values[at])
                    break
                at += 1
        return found


class UrlJudge:
    """Rules of one digest array, applied to batches of urls."""

    def __init__(self, rules: DigestArray, otherwise: str):
        self._rules, self._otherwise = rules, otherwise

    def _candidates(self, host: str, path: str) -> list[str]:
        """All strings of rules that would fit, longest first."""
        ends = (len(host) - n for n in self._rules.host_lengths if n <= len(host))
        hosts = [host[i:] for i in ends if i == 0 or host[i - 1] == "."]
        fits = [(len(h) + n, len(h), h + path[:n]) for h in hosts for n in self._rules.path_lengths if n <= len(path)]
        return [name for _, _, name in sorted(fits, reverse=True)]

    def judge(self, urls: list[str | None]) -> list[dict]:
        """Host, path, winning rule (None without one) and verdict of each url."""
        sites = [site_of(u) for u in urls]
        fits = [self._candidates(*site) for site in sites]
        found = iter(self._rules.lookup([name.encode("utf-8", "surrogatepass") for names in fits for name in names]))
        out = []
        for (host, path), names in zip(sites, fits, strict=True):
            values = [(name, next(found)) for name in names]
            rule, allow = next(((n, v) for n, v in values if v is not None), (None, None))
            verdict = self._otherwise if rule is None else "allow" if allow else "block"
            out.append({"host": host, "path": path, "rule": rule, "verdict": verdict})
        return out


def judge_urls(
    pages: DataFrame, rules: Iterable[tuple[str, str, bool]], url: str = "url", otherwise: str = "allow"
) -> DataFrame:
    """Add the struct column ``site`` (host, path, rule, verdict) to rows with a url.

    rules: (host, start of the path, allowed) triples. otherwise: verdict where no rule
    fits, also for missing urls and those without ``://``. Every row stays.
    """
    folder = shared_folder(pages.sparkSession, "url-rules")
    name = f"{folder.rpartition('/')[2]}.digests"
    files, path = file_system(folder)
    files.create_dir(path)
    with files.open_output_stream(f"{path}/{name}", compression=None) as sink:
        sink.write(DigestArray.dump(rules))
    pages.sparkSession.sparkContext.addFile(f"{folder}/{name}")

    @F.arrow_udf("host string, path string, rule string, verdict string")
    def judge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = UrlJudge(DigestArray(SparkFiles.get(name)), otherwise)
        for batch in batches:
            yield pa.array(known.judge(batch.to_pylist()), _JUDGED)

    return pages.withColumn("site", judge(pages[url]))
