"""URL filtering against a sorted array of digests.

A filter list is one file: the sorted 64-bit xxhash keys of its entries, followed by the
entries themselves. Tasks map the file into memory, so all workers of a machine share one
copy, and look up a whole batch of candidate keys with one vectorised binary search. The
stored entry is then compared in full, so a hash collision never blocks a page.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lexigraph.llm.tables import read
from lexigraph.session import work_dir

#: Rules as ``host/path`` and what they decide. A rule holds for its host and all
#: subdomains, for paths that start with its path; the longest rule that fits wins.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
#: Gambling, advert, adult, pharmacy and spam sites, blocked where no rule decides: names that
#: block every host with such a label, under any top-level domain, and ``host/path`` entries.
BLOCKED_SITES = tuple((
    # gambling
    "casino-win free-bets bet365 betfair betway bwin 888casino 888poker pokerstars partypoker williamhill ladbrokes "
    "unibet draftkings fanduel betmgm 1xbet stake-casino leovegas casumo mrgreen paddypower pinnacle-bet betsson "
    "bovada ignitioncasino slotomania online-casino casino/ bet/ poker/ "
    # adverts and tracking
    "ads-track doubleclick googlesyndication googleadservices adnxs adsrvr taboola outbrain criteo pubmatic "
    "rubiconproject openx casalemedia smartadserver adform popads popcash propellerads exoclick adcash revcontent "
    "mgid scorecardresearch quantserve zedo adroll amazon-adsystem.com/ ads.yahoo.com/ "
    # adult
    "adult-x pornhub xvideos xnxx xhamster redtube youporn tube8 spankbang chaturbate livejasmin stripchat brazzers "
    "onlyfans adultfriendfinder bongacams cam4 eporner beeg motherless xxx/ porn/ adult/ sex/ "
    # pharmacies
    "cheap-pills canadian-pharmacy cheap-viagra buy-viagra buy-cialis cheap-meds online-pharmacy rx-pills "
    "discount-pills viagra cialis "
    # spam
    "spam-farm link-farm buy-backlinks free-backlinks seo-backlinks cheap-replica replica-watches semalt "
    "buttons-for-website free-share-buttons best-seo-offer"
).split())


class DigestArray:
    """A filter list mapped from its file.

    Layout, all numbers 64-bit little endian: the number of entries, the sorted keys, the
    offsets of the entries in key order (one more than entries), then the UTF-8 entries.
    """

    def __init__(self, path: str):
        n = int(np.fromfile(path, dtype="<u8", count=1)[0])
        self.keys = np.memmap(path, dtype="<u8", mode="r", offset=8, shape=(n,)) if n else np.empty(0, "<u8")
        self.offsets = np.memmap(path, dtype="<u8", mode="r", offset=8 + 8 * n, shape=(n + 1,))
        size = int(self.offsets[-1])
        start = 16 + 16 * n
        self.entries = np.memmap(path, dtype="u1", mode="r", offset=start, shape=(size,)) if size else b""

    @staticmethod
    def packed(entries: Iterable[str]) -> bytes:
        coded = sorted((xxhash.xxh64_intdigest(e), e) for e in {e.encode() for e in entries})
        sizes = np.cumsum([0, *(len(e) for _, e in coded)])
        keys = np.array([len(coded), *(k for k, _ in coded)], dtype="<u8")
        return keys.tobytes() + sizes.astype("<u8").tobytes() + b"".join(e for _, e in coded)

    def find(self, candidates: list[bytes]) -> np.ndarray:
        """Whether each candidate is an entry of the list."""
        found = np.zeros(len(candidates), dtype=bool)
        if not len(self.keys) or not candidates:
            return found
        keys = np.fromiter(map(xxhash.xxh64_intdigest, candidates), np.uint64, len(candidates))
        at = np.searchsorted(self.keys, keys)
        live = np.flatnonzero(at < len(self.keys))
        for i in live[self.keys[at[live]] == keys[live]]:
            place = int(at[i])
            while not found[i] and place < len(self.keys) and self.keys[place] == keys[i]:
                found[i] = bytes(self.entries[self.offsets[place] : self.offsets[place + 1]]) == candidates[i]
                place += 1
        return found


def share(spark: SparkSession, entries: Iterable[str]) -> str:
    """Write a filter list to shared storage and have every machine fetch it; returns its file name there."""
    name = f"urls-{uuid.uuid4().hex}.digests"
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{work_dir(spark, 'urls')}/{name}")
    out = path.getFileSystem(spark._jsc.hadoopConfiguration()).create(path)
    out.write(DigestArray.packed(entries))
    out.close()
    spark.sparkContext.addFile(path.toString())
    return name


def _candidates(host: str, path: str, lengths: list[int]) -> Iterator[str]:
    """``host/path`` strings that an entry covering this page could have, longest host first."""
    while host:
        for n in lengths:
            if n <= len(path):
                yield host + path[:n]
        host = host.partition(".")[2]


def judge(pages: DataFrame, rules: dict[str, str], blocked: Iterable[str], url_col: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to each page.

    The host stands between the first ``://`` and the next ``/``, ``?``, ``#`` or the end,
    with A-Z lower-cased; the path follows, up to ``?``, ``#`` or the end. Both are empty
    for a null URL or one without ``://``. ``rule`` is the longest entry of ``rules`` that
    fits, or null; ``verdict`` is what that rule says, else ``block`` for a page under an
    entry of ``blocked``, else ``allow``. An entry of ``blocked`` without a slash is a name
    and covers every host that has it between its dots. Added columns replace columns of the same name.
    """
    blocked = list(blocked)
    spark = pages.sparkSession
    rule_file, blocked_file = share(spark, rules), share(spark, blocked)
    rule_lengths = sorted({len(r) - r.index("/") for r in rules}, reverse=True)
    blocked_lengths = sorted({len(b) - b.index("/") for b in blocked if "/" in b}, reverse=True)

    parts = F.regexp_extract(F.coalesce(F.col(f"`{url_col}`"), F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(parts, r"(?s)^[^/?#]*", 0)
    path = F.regexp_extract(parts, r"(?s)^[^/?#]*([^?#]*)", 1)
    lowered = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    pages = pages.withColumn("host", lowered).withColumn("path", path).drop("rule", "verdict")
    passed = pages.columns

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ruled, listed = DigestArray(SparkFiles.get(rule_file)), DigestArray(SparkFiles.get(blocked_file))

        def best(hosts, paths, array, lengths) -> list[str | None]:
            owners, candidates = [], []
            for i, (host, path) in enumerate(zip(hosts, paths, strict=True)):
                for c in _candidates(host, path, lengths):
                    owners.append(i)
                    candidates.append(c)
            fits: list[str | None] = [None] * len(hosts)
            for k in np.flatnonzero(array.find([c.encode() for c in candidates])):
                if len(candidates[k]) > len(fits[owners[k]] or ""):
                    fits[owners[k]] = candidates[k]
            return fits

        for batch in batches:
            hosts, paths = batch.column("host").to_pylist(), batch.column("path").to_pylist()
            fitting = best(hosts, paths, ruled, rule_lengths)
            sites = best(hosts, paths, listed, blocked_lengths)
            labels = sorted({label for host in hosts for label in host.split(".") if label})
            names = {labels[k] for k in np.flatnonzero(listed.find([label.encode() for label in labels]))}
            spam = [s or not names.isdisjoint(h.split(".")) for h, s in zip(hosts, sites, strict=True)]
            verdicts = [rules[r] if r else "block" if s else "allow" for r, s in zip(fitting, spam, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(fitting, pa.string()), pa.array(verdicts, pa.string())],
                [*passed, "rule", "verdict"],
            )

    return pages.mapInArrow(look_up, StructType([*pages.schema]).add("rule", "string").add("verdict", "string"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the URL of every row of the ``pages`` table."""
    judged = judge(read(spark, folder, "pages").select("page_id", "url"), RULES, BLOCKED_SITES)
    return judged.select("page_id", "host", "path", "rule", "verdict")
