"""Which license a text names: places that may name one are compressed with every known name at hand.

The names are ranked by the bytes that they save. The first one confirms if it and the place differ only in words that
do not tell licenses apart, such as "the" or "version"; or else the next one is tried.
"""

from __future__ import annotations

import re
from functools import cache, lru_cache

import zstandard

GNU = ("General Public License", "GPL")
#: What Creative Commons licenses ask for beyond naming the author, as short and long names spell it.
CC_TERMS = {"": ("", "", ""), "-NC": ("NC", "NonCommercial", "Non Commercial"), "-SA": ("SA", "ShareAlike", "Share Alike"),
            "-ND": ("ND", "NoDerivatives", "No Derivatives"), "-NC-SA": ("NC SA", "NonCommercial ShareAlike", "Non Commercial Share Alike"),
            "-NC-ND": ("NC ND", "NonCommercial NoDerivatives", "Non Commercial No Derivatives")}
CC_HEADS = ("CC BY", "Creative Commons BY", "Creative Commons Attribution", "creativecommons.org licenses by")
#: License, the names that notices give it, and its versions. Without versions it is a single license.
NAMES = [
    ("AGPL", [f"Affero {name}" for name in GNU] + ["AGPL"], ("1.0", "3.0")),
    ("LGPL", [f"{kind} {name}" for kind in ("Lesser", "Library") for name in GNU] + ["LGPL"], ("2.0", "2.1", "3.0")),
    ("GPL", [*GNU], ("1.0", "2.0", "3.0")),
    ("GFDL", ["Free Documentation License", "GFDL"], ("1.1", "1.2", "1.3")),
    ("Apache", ["Apache License", "Apache Software License", "Apache Software Foundation License", "Apache"], ("1.0", "1.1", "2.0")),
    ("MPL", ["Mozilla Public License", "MPL"], ("1.0", "1.1", "2.0")),
    ("EPL", ["Eclipse Public License", "EPL"], ("1.0", "2.0")),
    ("CC0-1.0", ["CC0", "CC0 1.0", "Creative Commons CC0", "Creative Commons CC0 1.0", "Creative Commons Zero", "Creative Commons Zero 1.0"], ()),
    *((f"CC-BY{terms}", [f"{head} {spelled}".strip() for head in CC_HEADS for spelled in dict.fromkeys(spellings)], ("1.0", "2.0", "2.5", "3.0", "4.0"))
      for terms, spellings in CC_TERMS.items()),
    *((f"BSD-{n}-Clause", [f"BSD {n} Clause", f"BSD {word} Clause", f"{n} Clause BSD", f"{word} Clause BSD", *(f"{name} License" for name in others)], ())
      for n, word, others in ((2, "two", ("Simplified BSD", "FreeBSD")), (3, "three", ("New BSD", "Modified BSD", "Revised BSD")), (4, "four", ("Original BSD",)))),
    ("BSD", ["BSD License", "BSD style License", "BSD"], ()),
    ("MIT", ["MIT License", "MIT X11 License", "MIT Expat License", "MIT"], ()),
    ("ISC", ["ISC License", "ISC"], ()),
    ("Zlib", ["zlib License", "zlib libpng License", "zlib"], ()),
    ("BSL-1.0", ["Boost Software License", "Boost Software License version 1.0", "BSL 1.0"], ()),
    ("Unlicense", ["The Unlicense", "Unlicense"], ()),
    ("Artistic", ["Artistic License"], ("1.0", "2.0")),
    ("EUPL", ["European Union Public License", "EUPL"], ("1.0", "1.1", "1.2")),
    ("CDDL", ["Common Development and Distribution License", "CDDL"], ("1.0", "1.1")),
    ("OFL", ["Open Font License"], ("1.0", "1.1")),
    ("MS-PL", ["Microsoft Public License"], ()),
    ("all rights reserved", ["all rights reserved", "all rights are reserved"], ()),
]
#: Names that mean a license only with a version behind them, or after words such as "licensed under".
WITH_VERSION, WITH_LEAD = {"Apache", "MPL", "EPL"}, {"Apache", "BSD", "MIT", "ISC", "zlib", "Unlicense"}
#: These two are written in capitals.
CAPITALS = {"MIT", "ISC"}
#: Words that do not tell licenses apart.
COMMON = {"gnu", "the", "of", "or", "either", "only", "later", "free", "software", "foundation", "public", "license", "licence", "licensed", "licenced",
          "licenses", "identifier", "under", "terms", "international", "version", "ver", "v", "are"}

LEAD = r"\b(?:under|licen[sc]e[ds]?|identifier)\b[\s:=\"'(]*(?:either\s+)?(?:of\s+)?(?:the\s+)?(?:terms\s+of\s+)?(?:the\s+)?|(?<=2\.0\sor\s)|(?<=2\.0/)"
#: What may stand between a name and its version.
VERSION = re.compile(
    r"(?:[\s,;:(\"'*#/-]+(?:as\s+published\s+by\s+(?:the\s+)?free\s+software\s+foundation|either|only|public|licen[sc]e|international)\b)*"
    r"[\s,;:(\"'*#/-]*(?P<word>(?:version|ver\.?|v\.?)\s*)?(?P<number>\d+(?:\.\d+)*)", re.IGNORECASE)
VERSION_BEFORE = re.compile(r"\b(?P<word>version|v\.?)\s*(?P<number>\d+(?:\.\d+)*)(?:\s+or\s+later|\s+only)?\s+of\s+the\s+(?:GNU\s+)?$", re.IGNORECASE)
PUBLISHED = re.compile(r"as\s+published\s+by", re.IGNORECASE)
PART = re.compile(r"[a-z]+?(?=v\d)|v(?=\d)|[a-z]+|\d+(?:\.\d+)*")


def pattern(name: str) -> str:
    """Where a name may stand, however its words are joined."""
    words = r"[\s/_(),-]+".join(re.escape(word) for word in name.split()).replace("License", "Licen[sc]e")
    return f"(?-i:{words})" if name in CAPITALS else words


def places() -> re.Pattern:
    """Every place that may name a license; long names go before those that they begin with."""
    names = sorted({name for _, own, _ in NAMES for name in own}, key=lambda name: (-len(name), name))
    alone = "|".join(pattern(name) for name in names if name not in WITH_VERSION | WITH_LEAD)
    versioned = "|".join(pattern(name) for name in names if name in WITH_VERSION)
    led = "|".join(pattern(name) for name in names if name in WITH_LEAD)
    return re.compile(rf"\b(?:GNU\s+)?(?:{alone})(?=v?\d|\b)|\b(?:{versioned})(?=[\s-]*(?:v|version\s)?\s*[12]\b)|(?:{LEAD})(?!(?:{alone})\b)(?:{led})\b", re.IGNORECASE)


PLACES = places()


def telling(text: str) -> list[str]:
    """The words and numbers that tell licenses apart; 3 is 3.0."""
    parts = PART.findall(PUBLISHED.sub(" ", text).lower())
    return sorted(f"{p}.0" if p.isdigit() else p for p in parts if p not in COMMON)


@cache
def wordings() -> list[tuple[str, list[str], zstandard.ZstdCompressor]]:
    """License, telling words and compressor of every name, with each version and without."""
    found = []
    for license, names, versions in NAMES:
        for name in names:
            for version in ("", *versions):
                wording = f"{name} version {version}" if version else name
                data = zstandard.ZstdCompressionDict(f"licensed under the {wording}".lower().encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
                found.append((f"{license}-{version}" if version else license, telling(wording),
                              zstandard.ZstdCompressor(level=3, write_content_size=False, dict_data=data)))
    return found


@lru_cache(maxsize=10_000)
def license_of(place: str) -> str | None:
    """The license whose name saves most when the place is compressed with it, of those that the wording confirms."""
    data, words = place.lower().encode(), telling(place)
    sizes = [len(compressor.compress(data)) for _, _, compressor in wordings()]
    for k in sorted(range(len(sizes)), key=sizes.__getitem__):
        if wordings()[k][1] == words:
            return wordings()[k][0]
    return None


def named_licenses(text: str):
    """(license, begin, end) of each license named in the text; a name without a version gives its family.

    A version that a family does not have is another license, which is passed over.
    """
    for found in PLACES.finditer(text):
        begin, end = found.span()
        after = VERSION.match(text, end)
        before = None if after else VERSION_BEFORE.search(text, max(0, begin - 60), begin)
        if after or before:
            first, last = (begin, after.end()) if after else (before.start(), end)
            license = license_of(text[first:last])
            if license:
                yield license, first, last
                continue
        license = license_of(text[begin:end])
        if license and not ((after or before) and (after or before)["word"] and any(own == license and versions for own, _, versions in NAMES)):
            yield license, begin, end
