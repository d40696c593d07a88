"""Judging urls by a list of sites and folders, or of single urls, however long the list.

The listed addresses set bits in a blocked Bloom filter, whose size is bounded
and which every task can hold. Only urls that may be listed reach the exact
join, which removes the filter's false positives. Single urls are compared in
canonical form, so that spellings of one address meet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.text import SPACES, lower_ascii
from tidewater.session import stored

MAX_BLOCKS = 1 << 18  # of 4 x 64 bits, 8 MB; room for 4 million addresses at 16 bits each
WORDS = 4
_URL = r"(?s)^([A-Za-z][A-Za-z0-9+.-]*)://(?:[^/?#@]*@)?([^/?#]*?)\.?(?::([0-9]*))?(/[^?#]*)?(\?[^#]*)?(?:#.*)?$"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def with_address(pages: DataFrame, url: str = "url") -> DataFrame:
    """``pages`` with ``host`` (A-Z lower-cased) and ``path``; both empty without ``://``."""
    value = F.coalesce(F.col(url), F.lit(""))
    return (pages.withColumn("host", lower_ascii(F.regexp_extract(value, _PARTS, 1)))
            .withColumn("path", F.regexp_extract(value, _PARTS, 2)))


def _plain_escapes(url: Column) -> Column:
    """``url`` with escaped letters, digits and ``-._~`` written out and other escapes in upper case."""
    def after_percent(piece: Column) -> Column:
        code, rest = F.upper(F.left(piece, F.lit(2))), F.substring(piece, 3, 1 << 30)
        char = F.char(F.conv(code, 16, 10).cast("long"))
        return (F.when(~piece.rlike("^[0-9A-Fa-f]{2}"), F.concat(F.lit("%"), piece))
                .when(char.rlike("^[A-Za-z0-9._~-]$"), F.concat(char, rest)).otherwise(F.concat(F.lit("%"), code, rest)))
    return F.array_join(F.transform(F.split(url, "%"), lambda piece, i: F.when(i == 0, piece).otherwise(after_percent(piece))), "")


def _without_dots(path: Column) -> Column:
    """``path`` with its ``.`` and ``..`` segments carried out."""
    whole = F.when(path.rlike(r"/\.\.?$"), F.concat(path, F.lit("/"))).otherwise(path)
    kept = F.aggregate(
        F.split(F.substring(whole, 2, 1 << 30), "/"), F.array().cast("array<string>"),
        lambda before, segment: F.when(segment == "..", F.slice(before, 1, F.greatest(F.size(before) - 1, F.lit(0))))
        .when(segment == ".", before).otherwise(F.concat(before, F.array(segment))))
    return F.concat(F.lit("/"), F.array_join(kept, "/"))


def canonical_url(url: Column) -> Column:
    """One spelling for all urls of an address; null for what is no url with ``://``.

    Scheme and host are in lower case. User names, the scheme's default port, a final dot of the
    host, dot segments, the fragment and surrounding white space are left out.
    """
    plain = _plain_escapes(F.btrim(url, F.lit(SPACES)))
    scheme, host, port, path, query = [F.regexp_extract(plain, _URL, i) for i in range(1, 6)]
    scheme = F.lower(scheme)
    usual = (port == "") | ((scheme == "http") & (port == "80")) | ((scheme == "https") & (port == "443"))
    return F.when(plain.rlike(_URL), F.concat(
        scheme, F.lit("://"), F.lower(host), F.when(usual, "").otherwise(F.concat(F.lit(":"), port)),
        F.when(path.contains("/."), _without_dots(path)).when(path == "", "/").otherwise(path), query))


def _masks(key: Column) -> list[Column]:
    """Two bits in each word of a block, from separate hashes of the address."""
    bit = [F.pmod(F.shiftrightunsigned(F.xxhash64(key, F.lit(w)), 8 * i), F.lit(64)).cast("int")
           for w in range(WORDS) for i in range(2)]
    one = [F.expr("1L")] * len(bit)
    set_bits = [F.call_function("shiftleft", o, b) for o, b in zip(one, bit)]
    return [set_bits[2 * w].bitwiseOR(set_bits[2 * w + 1]) for w in range(WORDS)]


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks))


def blocked_bloom_filter(listed: DataFrame, key: str, blocks: int) -> DataFrame:
    """One row ``block, w0..w3`` per block with a bit set: at most ``blocks`` rows."""
    masks = [m.alias(f"w{i}") for i, m in enumerate(_masks(F.col(key)))]
    return (listed.select(_block(F.col(key), blocks).alias("block"), *masks)
            .groupBy("block").agg(*[F.bit_or(f"w{i}").alias(f"w{i}") for i in range(WORDS)]))


def _may_be_listed(asked: DataFrame, listed: DataFrame, key: str, blocks: int) -> DataFrame:
    """The rows of ``asked`` whose ``key`` passes the filter of the ``listed`` ones."""
    bloom = F.broadcast(blocked_bloom_filter(listed, key, blocks))
    hit = [F.col(f"w{i}").bitwiseAND(m) == m for i, m in enumerate(_masks(F.col(key)))]
    return (asked.withColumn("block", _block(F.col(key), blocks)).join(bloom, "block")
            .where(hit[0] & hit[1] & hit[2] & hit[3]).select(*asked.columns))


def _blocks(listed: int) -> int:
    return min(MAX_BLOCKS, max(1, listed // 16))


def listed_urls(pages: DataFrame, listed: DataFrame, url: str = "url") -> DataFrame:
    """``pages`` with ``is_listed``: whether the url's canonical form is that of a url in ``listed``.

    Both tables name the url's column ``url``. Null and malformed urls are never listed.
    Repeated pages are all returned; repeated entries of the list count once. A column
    ``is_listed`` of the pages is replaced. Urls of any length are compared whole.
    """
    address = canonical_url(F.col(url)).alias("_address")
    known = stored(listed.select(address).where("_address IS NOT NULL").distinct(), "listed-urls")
    asked = pages.select(address).where("_address IS NOT NULL").distinct()
    found = _may_be_listed(asked, known, "_address", _blocks(known.count())).join(known, "_address", "left_semi")
    return (pages.drop("is_listed").withColumn("_address", address)
            .join(found.withColumn("is_listed", F.lit(True)), "_address", "left").drop("_address")
            .withColumn("is_listed", F.coalesce("is_listed", F.lit(False))))


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """``pages`` (with ``host`` and ``path``) with ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and
    all subdomains where the page's path starts with the rule's path. The longest
    rule wins; of equally long ones the one with the longer host. Pages without
    a fitting rule, null and malformed urls among them, get a null rule and the
    verdict ``otherwise``. Repeated pages are judged once and all returned. Of
    rules listed twice the lowest verdict in alphabetical order holds, so
    ``allow`` goes before ``block``.
    """
    rules = (rules.groupBy("host", "path").agg(F.min("verdict").alias("verdict"))
             .withColumn("rule", F.concat("host", "path")).withColumn("address", F.concat_ws("\n", "host", "path")))
    blocks = _blocks(rules.count())
    lengths = [row[0] for row in rules.select(F.char_length("path")).distinct().collect()]  # at most the longest path
    addresses = pages.select("host", "path").distinct()
    labels = F.split("host", r"\.")
    sites = F.transform(F.sequence(F.lit(1), F.size(labels)),
                        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    folders = F.array_distinct(F.transform(F.array(*[F.lit(n) for n in lengths]).cast("array<int>"),
                                           lambda n: F.left("path", n)))
    asked = (addresses.withColumn("_site", F.explode(sites)).withColumn("_folder", F.explode(folders))
             .select("host", "path", F.concat_ws("\n", "_site", "_folder").alias("address")))
    exact = _may_be_listed(asked, rules, "address", blocks).join(rules.select("address", "rule", "verdict", F.char_length("host").alias("_site")), "address")
    longest = F.max(F.struct(F.char_length("rule"), "_site", "rule", "verdict")).alias("_best")
    judged = exact.groupBy("host", "path").agg(longest).select("host", "path", "_best.rule", "_best.verdict")
    return (pages.drop("rule", "verdict").join(judged, ["host", "path"], "left")
            .withColumn("verdict", F.coalesce("verdict", F.lit(otherwise))))
