"""Find licence notices in texts with ordered signature rules.

A text is scanned only if it holds a keyword that some rule needs. Its words, joined
by single spaces, are then matched with the rules of the keywords found. A match that
lies inside another one is dropped; of equal spans the rule with the better priority stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What separates words: every ASCII character but digits and letters.
NOT_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]++"

#: Phrases that are reported wherever they stand, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Label, keyword and name pattern of each licence, as lower-case words.
LICENCES = [
    ("afl", "academic", "academic free"),
    ("agpl", "affero", "(?:gnu )?affero general public"),
    ("apache", "apache", "apache(?: software)?"),
    ("artistic", "artistic", "artistic"),
    ("beerware", "beerware", "beerware"),
    ("bsd", "bsd", "(?:modified |new |simplified |[0234] clause |(?:two|three|four) clause )?bsd(?: [0234] clause)?"),
    ("bsl", "boost", "boost software"),
    ("busl", "business", "business source"),
    ("cc0", "cc0", "cc0"),
    ("cc-by-nc", "nc", "cc by nc"),
    ("cc-by-nc-nd", "nd", "cc by nc nd"),
    ("cc-by-nc-sa", "sa", "cc by nc sa"),
    ("cc-by-nd", "nd", "cc by nd"),
    ("cc-by-sa", "sa", "cc by sa"),
    ("cddl", "cddl", "cddl"),
    ("cecill", "cecill", "cecill"),
    ("cpl", "common", "common public"),
    ("creative-commons", "commons", "creative commons(?: attribution)?(?: non ?commercial)?(?: share ?alike| no derivatives)?"),
    ("ecl", "educational", "educational community"),
    ("epl", "eclipse", "eclipse public"),
    ("eupl", "european", "european union public"),
    ("gfdl", "documentation", "(?:gnu )?free documentation"),
    ("gpl", "gpl", "(?:gnu )?gpl"),
    ("gpl", "general", "(?:gnu )?general public"),
    ("isc", "isc", "isc"),
    ("lgpl", "lgpl", "(?:gnu )?lgpl"),
    ("lgpl", "lesser", "(?:gnu )?lesser general public"),
    ("lppl", "latex", "latex project public"),
    ("mit", "mit", "mit"),
    ("mpl", "mozilla", "mozilla public"),
    ("ms-pl", "microsoft", "microsoft public"),
    ("ncsa", "illinois", "university of illinois(?: ncsa)?(?: open source)?"),
    ("odbl", "database", "open (?:data commons open )?database"),
    ("ofl", "font", "(?:sil )?open font"),
    ("openssl", "openssl", "openssl"),
    ("osl", "open", "open software"),
    ("php", "php", "php"),
    ("postgresql", "postgresql", "postgresql"),
    ("psf", "python", "python(?: software foundation)?"),
    ("unlicense", "unlicense", "unlicense"),
    ("upl", "universal", "universal permissive"),
    ("w3c", "w3c", "w3c(?: software)?"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("x11", "x11", "x11"),
    ("zlib", "zlib", "zlib"),
    ("zpl", "zope", "zope public"),
]
#: Label, keyword and pattern of short identifiers, as they stand in SPDX lines and after "licensed under".
IDENTIFIERS = [
    ("0bsd", "0bsd", "0bsd"),
    ("afl", "afl", "afl"),
    ("agpl", "agpl", "(?:gnu )?agpl"),
    ("apache", "apache", "apache"),
    ("apsl", "apsl", "apsl"),
    ("artistic", "artistic", "artistic"),
    ("beerware", "beerware", "beerware"),
    ("blueoak", "blueoak", "blueoak"),
    ("bsd", "bsd", "bsd"),
    ("bsl", "bsl", "bsl(?! ?v?1 1)"),
    ("busl", "busl", "busl"),
    ("busl", "bsl", "bsl(?= ?v?1 1)"),
    ("cc-by", "by", "cc by"),
    ("cc-by-nc", "nc", "cc by nc"),
    ("cc-by-nc-nd", "nd", "cc by nc nd"),
    ("cc-by-nc-sa", "sa", "cc by nc sa"),
    ("cc-by-nd", "nd", "cc by nd"),
    ("cc-by-sa", "sa", "cc by sa"),
    ("cc0", "cc0", "cc0"),
    ("cddl", "cddl", "cddl"),
    ("cecill", "cecill", "cecill(?: [bc])?"),
    ("cpal", "cpal", "cpal"),
    ("cpl", "cpl", "cpl"),
    ("ecl", "ecl", "ecl"),
    ("epl", "epl", "epl"),
    ("eupl", "eupl", "eupl"),
    ("gfdl", "gfdl", "(?:gnu )?gfdl"),
    ("gpl", "gpl", "(?:gnu )?gpl"),
    ("isc", "isc", "isc"),
    ("lgpl", "lgpl", "(?:gnu )?lgpl"),
    ("lppl", "lppl", "lppl"),
    ("mit", "mit", "mit"),
    ("mpl", "mpl", "mpl"),
    ("ms-pl", "pl", "ms pl"),
    ("ms-rl", "rl", "ms rl"),
    ("ncsa", "ncsa", "ncsa"),
    ("odbl", "odbl", "odbl"),
    ("odc-by", "odc", "odc by"),
    ("ofl", "ofl", "(?:sil )?ofl"),
    ("openssl", "openssl", "openssl"),
    ("osl", "osl", "osl"),
    ("pddl", "pddl", "pddl"),
    ("php", "php", "php"),
    ("postgresql", "postgresql", "postgresql"),
    ("psf", "psf", "psf"),
    ("psf", "python", "python"),
    ("qpl", "qpl", "qpl"),
    ("sspl", "sspl", "sspl"),
    ("unlicense", "unlicense", "unlicense"),
    ("upl", "upl", "upl"),
    ("w3c", "w3c", "w3c"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("x11", "x11", "x11"),
    ("zlib", "zlib", "zlib"),
    ("zpl", "zpl", "zpl"),
]
#: Identifiers that mean a licence wherever a version follows, as in "GPLv3" or "MPL 2.0".
VERSIONED = ["agpl", "apsl", "busl", "cddl", "cecill", "epl", "eupl", "gfdl", "gpl", "lgpl", "lppl", "mpl", "odbl", "ofl", "sspl"]
VERSION = "(?: ?(?:v|version |v )?[0-9]+(?: [0-9]+)*)"
#: Wordings around an identifier, as in ``WORDINGS``.
SHORT_WORDINGS = [
    (1, 1.0, f"spdx license identifier {{name}}{VERSION}?(?: clause)?(?: only| or later)?"),
    (2, 0.95, f"(?:re)?licen[sc]ed under (?:the |an? )?(?:terms of the )?{{name}}{VERSION}?(?: licen[sc]e)?"),
    (3, 0.9, f"(?:released|distributed|published|available|covered) under (?:the |an? )?(?:terms of the )?{{name}}{VERSION}?(?: licen[sc]e)?"),
    (4, 0.8, f"{{name}}{VERSION}? licen[sc]e"),
]
#: Wordings around a licence's name: priority (1 is best), how sure a match is, and the pattern.
WORDINGS = [
    (2, 0.95, "(?:re)?licen[sc]ed under (?:the |an? )?(?:terms of the )?{name}(?: licen[sc]e)?(?: v| version)?(?: [0-9]+)*"),
    (3, 0.9, "(?:released|distributed|published|available|covered) under (?:the |an? )?(?:terms of the )?{name}(?: licen[sc]e)?(?: v| version)?(?: [0-9]+)*"),
    (4, 0.8, "{name} licen[sc]e(?: v| version)?(?: [0-9]+)*"),
]
#: Notices that name no licence: label, keyword, priority, certainty, pattern.
NOTICES = [
    ("copyright", "copyright", 6, 0.5, "copyright (?:c )?(?:[0-9]{4} ?)+"),
    ("no-warranty", "warranty", 6, 0.5, "(?:without warranty of any kind|without any warranty)"),
    ("proprietary", "confidential", 6, 0.7, "(?:proprietary and confidential|confidential and proprietary)"),
    ("public-domain", "domain", 6, 0.7, "(?:in|into|to) the public domain"),
    ("reserved", "reserved", 6, 0.6, "(?:all|some) rights(?: are)? reserved"),
    ("permission", "permission", 6, 0.6, "permission is hereby granted"),
]
#: Wording of the licences themselves, which often stands without their name: label, keyword, priority, certainty, pattern.
TEXTS = [
    ("agpl", "interacting", 5, 0.8, "users interacting with it remotely through a computer network"),
    ("apache", "perpetual", 5, 0.8, "perpetual worldwide non exclusive no charge royalty free irrevocable (?:copyright|patent) license"),
    ("apache", "governing", 5, 0.7, "see the license for the specific language governing permissions and limitations"),
    ("artistic", "artistic", 5, 0.7, "copyright holder maintains some semblance of artistic control"),
    ("beerware", "beer", 5, 0.8, "you can buy me a beer in return"),
    ("bsd", "redistribution", 5, 0.8, "redistribution and use in source and binary forms"),
    ("bsd", "endorse", 5, 0.7, "may be used to endorse or promote products derived from this software"),
    ("bsd", "governed", 5, 0.9, "governed by a bsd style license"),
    ("bsl", "accompanying", 5, 0.8, "organization obtaining a copy of the software and accompanying documentation covered by this license"),
    ("busl", "production", 5, 0.8, "redistribute and make non production use of the licensed work"),
    ("cc0", "waives", 5, 0.7, "(?:waives|waived) all (?:of (?:his|her|their) )?(?:copyright|rights)"),
    ("epl", "accompanying", 5, 0.9, "accompanying materials are made available under the terms of the eclipse public license"),
    ("gfdl", "invariant", 5, 0.9, "with no invariant sections"),
    ("gpl", "redistribute", 5, 0.8, "this program is free software you can redistribute it and or modify it"),
    ("gpl", "verbatim", 5, 0.7, "everyone is permitted to copy and distribute verbatim copies"),
    ("isc", "fee", 5, 0.8, "permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee"),
    ("lgpl", "library", 5, 0.8, "this library is free software you can redistribute it and or modify it"),
    ("mit", "hereby", 5, 0.8, "permission is hereby granted free of charge to any person obtaining a copy"),
    ("mpl", "mozilla", 5, 0.9, "this source code form is subject to the terms of the mozilla public license"),
    ("ofl", "font", 5, 0.8, "font software may be sold by itself|this font software is licensed under the sil open font license"),
    ("unlicense", "unencumbered", 5, 0.9, "free and unencumbered software released into the public domain"),
    ("wtfpl", "fuck", 5, 0.9, "do what the fuck you want to"),
    ("zlib", "misrepresented", 5, 0.8, "origin of this software must not be misrepresented"),
]


def rules() -> list[tuple[str, str, int, float, str]]:
    """All signature rules: label, keyword, priority, certainty and pattern."""
    named = [(label, key, rank, sure, wording.format(name=name)) for label, key, name in LICENCES for rank, sure, wording in WORDINGS]
    short = [(label, key, rank, sure, wording.replace("{name}", name)) for label, key, name in IDENTIFIERS for rank, sure, wording in SHORT_WORDINGS]
    versioned = [(x, x, 5, 0.7, f"(?:gnu )?{x}{VERSION}(?: only| or later)?") for x in VERSIONED]
    return named + short + versioned + TEXTS + NOTICES


def _spans(words: Column, rule: Column) -> Column:
    """Where a rule matches, as word positions: each match begins after the pieces and matches before it."""
    count = lambda text: (F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))).cast("int")
    # " w1 w2 w3" has a space before each word, so spaces count words.
    pattern = F.concat(F.lit(" (?:"), rule["pattern"], F.lit(")(?= |$)"))
    found = F.regexp_extract_all(words, pattern, F.lit(0))
    pieces = F.split(words, pattern, F.lit(-1))
    empty = F.array().cast("array<struct<start:int,end:int,label:string,priority:int,certainty:double>>")
    both = F.zip_with(F.slice(pieces, F.lit(1), F.size(found)), found, lambda p, m: F.struct(count(p).alias("gap"), count(m).alias("n")))
    step = lambda done, b: F.struct(
        (done["at"] + b["gap"] + b["n"]).alias("at"),
        F.concat(done["spans"], F.array(F.struct(
            (done["at"] + b["gap"]).alias("start"), (done["at"] + b["gap"] + b["n"]).alias("end"), rule["label"].alias("label"),
            rule["priority"].alias("priority"), rule["certainty"].alias("certainty")))).alias("spans"))
    return F.aggregate(both, F.struct(F.lit(0).alias("at"), empty.alias("spans")), step, lambda done: done["spans"])


def _outermost(spans: Column) -> Column:
    """Drop every span that lies inside one that begins earlier, is longer or has the better priority."""
    first = F.array_sort(F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), (-s["end"]).alias("back"), s["priority"].alias("priority"), s["label"].alias("label"),
        s["certainty"].alias("certainty"))))
    kept = F.array().cast("array<struct<start:int,back:int,priority:int,label:string,certainty:double>>")
    step = lambda done, s: F.when(-s["back"] <= done["reach"], done).otherwise(
        F.struct((-s["back"]).alias("reach"), F.concat(done["kept"], F.array(s)).alias("kept")))
    out = F.aggregate(first, F.struct(F.lit(-1).alias("reach"), kept.alias("kept")), step, lambda done: done["kept"])
    return F.transform(out, lambda s: F.struct(
        s["label"].alias("label"), s["start"].alias("start"), (-s["back"]).alias("end"), s["certainty"].alias("certainty")))


def scan_licences(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add licence findings to every row of ``docs``; rows and other columns stay as they are.

    Adds ``n_words``, ``phrases`` (array of label and start, in words from 0, for every
    place of the phrases in ``PHRASES``) and ``notices`` (array of label, start, end and
    certainty after overlaps are resolved). A null or empty text has no words and empty
    arrays. Columns of ``docs`` with these names are replaced.
    """
    table = rules()
    keywords = sorted({r[1] for r in table})
    table_sql = F.array(*[F.struct(
        F.lit(label).alias("label"), F.lit(key).alias("keyword"), F.lit(rank).alias("priority"), F.lit(sure).alias("certainty"),
        F.lit(pattern).alias("pattern")) for label, key, rank, sure, pattern in table])
    plain = F.coalesce(F.col(text), F.lit(""))
    # Every phrase and rule holds one of these strings, so the many texts without them are not split up.
    gate = plain.rlike(r"(?i)licen[sc]|gpl|cc0|reserved|copyright|warranty|confidential|domain|permission|(?:ed|able)[^0-9a-z]+under|spdx|cc[^0-9a-z]"
                        rf"|(?:{'|'.join(VERSIONED)})[^0-9a-z]*v?(?:ersion)?[^0-9a-z]*[0-9]"
                        r"|interacting|perpetual|artistic|beer|redistribut|endorse|waive|invariant|verbatim|without[^0-9a-z]+fee|unencumbered|fuck|misrepresented|font[^0-9a-z]+software")
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    words = F.concat(F.lit(" "), F.trim(F.regexp_replace(F.translate(plain, upper, lower), NOT_WORD, " ")))
    out = docs.withColumns({"n_words": F.regexp_count(plain, F.lit(WORD)).cast("long"), "_words": F.when(gate, words)})
    found = F.array_distinct(F.regexp_extract_all("_words", F.lit(f" ({'|'.join(keywords)})(?:v?[0-9]+)?(?= |$)"), F.lit(1)))
    # The one-element array holds the keywords found, so that they are looked for once and not for each rule.
    notices = F.transform(F.array(found), lambda keys: _outermost(F.flatten(F.transform(
        F.filter(table_sql, lambda r: F.array_contains(keys, r["keyword"])), lambda r: _spans(F.col("_words"), r)))))[0]
    bases = F.array(*[F.struct(
        F.lit(label).alias("label"), F.lit(0).alias("priority"), F.lit(1.0).alias("certainty"), F.lit(phrase).alias("pattern"))
        for phrase, label in PHRASES.items()])
    phrases = F.transform(F.flatten(F.transform(bases, lambda r: _spans(F.col("_words"), r))),
                          lambda s: F.struct(s["label"].alias("label"), s["start"].alias("start")))
    none = lambda kind: F.array().cast(f"array<struct<{kind}>>")
    is_gated = F.col("_words").isNotNull()
    return out.withColumns({
        "phrases": F.when(is_gated, phrases).otherwise(none("label:string,start:int")),
        "notices": F.when(is_gated, notices).otherwise(none("label:string,start:int,end:int,certainty:double")),
    }).drop("_words")
