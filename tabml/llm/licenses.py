"""Find licence statements with ordered signatures, using Spark's own string functions only.

A text is reduced to its words.  Texts that no signature matches stop there.  For the others the
signatures of the licences named there are tried in order of priority, most explicit wording first.  A match
claims its stretch of the text, and a later one counts unless it lies wholly inside a claimed stretch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Phrases that always count, with their labels.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Version and edition after a Creative Commons name, and what stands between a GNU licence and its version.
EDITION = "(?: [1-4] [0-9])?(?: international| unported| generic)?(?: public)?"
VERSION = "(?: as published by the free software foundation)?(?: either)?(?: version| v)? ?"
GNU = "(?:gnu )?"

# Label and pattern of official titles, which count even without a wording around them; words are
# lower-case and separated by single spaces, so "GPL-3.0+" reads "gpl 3 0".
TITLES = (
    ("cc-by-nc-nd", f"creative commons attribution non ?commercial no ?deriv(?:ative)?s{EDITION}"),
    ("cc-by-nc-sa", f"creative commons attribution non ?commercial share ?alike{EDITION}"),
    ("cc-by-nc", f"creative commons attribution non ?commercial{EDITION}"),
    ("cc-by-nd", f"creative commons attribution no ?deriv(?:ative)?s{EDITION}"),
    ("cc-by-sa", f"creative commons attribution share ?alike{EDITION}"),
    ("cc-by", f"creative commons attribution{EDITION}"),
    ("agpl-3", f"{GNU}affero (?:gnu )?general public licen[sc]e{VERSION}3(?: 0)?"),
    ("agpl", f"{GNU}affero (?:gnu )?general public licen[sc]e"),
    ("lgpl-3", f"{GNU}lesser general public licen[sc]e{VERSION}3(?: 0)?"),
    ("lgpl-2-1", f"{GNU}lesser general public licen[sc]e{VERSION}2 1"),
    ("lgpl", f"{GNU}(?:lesser|library) general public licen[sc]e"),
    ("gpl-3", f"{GNU}general public licen[sc]e{VERSION}3(?: 0)?"),
    ("gpl-2", f"{GNU}general public licen[sc]e{VERSION}2(?: 0)?"),
    ("gpl", "gnu general public licen[sc]e"),
    ("apache-2", "apache(?: software)? licen[sc]e(?: version| v)? ?2(?: 0)?"),
    ("mpl-1-1", "mozilla public licen[sc]e(?: version| v)? ?1 1"),
    ("mpl-2", "mozilla public licen[sc]e(?: version| v)? ?2(?: 0)?"),
    ("epl-1", "eclipse public licen[sc]e(?: version| v)? ?1(?: 0)?"),
    ("epl-2", "eclipse public licen[sc]e(?: version| v)? ?2(?: 0)?"),
    ("cddl", "common development and distribution licen[sc]e"),
    ("eupl", "european union public licen[sc]e"),
    ("boost-1", "boost software licen[sc]e(?: version)?(?: 1 0)?"),
    ("ofl-1-1", "sil open font licen[sc]e(?: version)?(?: 1 1)?"),
)

# Label and pattern of all names that count within a wording.
LICENSES = (
    *TITLES,
    ("cc-by-nc-nd", f"cc by nc nd{EDITION}"),
    ("cc-by-nc-sa", f"cc by nc sa{EDITION}"),
    ("cc-by-nc", f"cc by nc{EDITION}"),
    ("cc-by-nd", f"cc by nd{EDITION}"),
    ("cc-by-sa", f"cc by sa{EDITION}"),
    ("cc-by", f"cc by{EDITION}"),
    ("cc0", "cc0(?: 1 0)?(?: universal)?"),
    ("agpl-3", f"{GNU}a ?gpl(?: version| v)? ?3(?: 0)?"),
    ("agpl", f"{GNU}agpl"),
    ("lgpl-3", f"{GNU}lgpl(?: version| v)? ?3(?: 0)?"),
    ("lgpl-2-1", f"{GNU}lgpl(?: version| v)? ?2 1"),
    ("lgpl", f"{GNU}lgpl"),
    ("gpl-3", f"{GNU}gpl(?: version| v)? ?3(?: 0)?"),
    ("gpl-2", f"{GNU}gpl(?: version| v)? ?2(?: 0)?"),
    ("gpl", f"{GNU}gpl"),
    ("apache-2", "apache(?: software)?(?: licen[sc]e)?(?: version| v)? ?2(?: 0)?"),
    ("apache-1-1", "apache(?: software)? licen[sc]e (?:version )?1 1"),
    ("mit", "mit(?: x11)?|expat"),
    ("bsd-2", "(?:2|two) clause bsd|bsd 2(?: clause)?|simplified bsd"),
    ("bsd-3", "(?:3|three) clause bsd|bsd 3(?: clause)?|(?:new|modified) bsd"),
    ("bsd-4", "(?:4|four) clause bsd|bsd 4(?: clause)?|original bsd"),
    ("0bsd", "0bsd|zero clause bsd"),
    ("isc", "isc"),
    ("mpl-1-1", "mpl 1 1"),
    ("mpl-2", "mpl 2(?: 0)?"),
    ("epl-1", "epl 1(?: 0)?"),
    ("epl-2", "epl 2(?: 0)?"),
    ("cddl", "cddl(?: 1 [01])?"),
    ("eupl", "eupl(?: 1 [12])?"),
    ("artistic-2", "artistic(?: licen[sc]e)? 2(?: 0)?"),
    ("artistic-1", "artistic(?: licen[sc]e)? 1(?: 0)?"),
    ("boost-1", "boost software(?: licen[sc]e)?(?: 1 0)?"),
    ("zlib", "zlib(?: libpng)?"),
    ("unlicense", "unlicense"),
    ("wtfpl", "wtfpl"),
    ("openssl", "openssl"),
    ("python-2", "python software foundation"),
    ("ofl-1-1", "sil open font"),
    ("odbl", "odbl(?: 1 0)?"),
    ("odc-by", "odc by"),
    ("gfdl", "(?:gnu )?free documentation"),
    ("postgresql", "postgresql"),
    ("ms-pl", "microsoft public"),
)

# Label and pattern of sentences from the licences themselves.
BSD = "redistributions? and use in source and binary forms with or without modification (?:are|is) permitted"
NO_NAMES = "(?:neither the names?|the names? of the author may not)"
PERMISSION = "permission is hereby granted free of charge"
BODIES = (
    ("bsd-4", f"{BSD}(?: [^ ]+){{0,150}}? all advertising materials(?: [^ ]+){{0,80}}? {NO_NAMES}"),
    ("bsd-3", f"{BSD}(?: [^ ]+){{0,150}}? {NO_NAMES}"),
    ("bsd-2", BSD),
    ("boost-1", f"{PERMISSION} to any person or organization obtaining a copy of the software"),
    ("ofl-1-1", f"{PERMISSION} to any person obtaining a copy of the font software"),
    ("mit", PERMISSION),
    ("isc", "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted provided"),
    ("0bsd", "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
    ("zlib", "this software is provided as is without any express or implied warranty in no event will the authors be held liable"),
    ("wtfpl", "do what the fuck you want to public licen[sc]e"),
)

# Label and words of notices, licence texts and addresses, each as its authors publish it.
NOTICES = (
    ("gpl-3", "the gnu general public license is a free copyleft license for software and other kinds of works"),
    ("gpl-2", "by contrast the gnu general public license is intended to guarantee your freedom to share and change free software"),
    ("agpl-3", "the gnu affero general public license is a free copyleft license for software and other kinds of works"),
    ("lgpl-2-1", "this license the lesser general public license applies to some specially designated software packages"),
    ("lgpl-2", "this license the library general public license applies to some specially designated free software foundation software"),
    ("lgpl-3", "this version of the gnu lesser general public license incorporates the terms and conditions of version 3"),
    ("classpath", "linking this library statically or dynamically with other modules is making a combined work based on this library"),
    ("gfdl", "permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license"),
    ("gfdl", "the purpose of this license is to make a manual textbook or other functional and useful document free in the sense of freedom"),
    ("apache-2", "you may not use this file except in compliance with the license you may obtain a copy of the license at http www apache org licenses license 2 0"),
    ("apache-2", "each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable copyright license"),
    ("apache-1-1", "the names apache and apache software foundation must not be used to endorse or promote products derived from this software"),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("mpl-1-1", "the contents of this file are subject to the mozilla public license version 1 1"),
    ("epl", "the accompanying program is provided under the terms of this eclipse public license"),
    ("epl-2", "the accompanying materials are made available under the terms of the eclipse public license 2 0"),
    ("epl-1", "the accompanying materials are made available under the terms of the eclipse public license v1 0"),
    ("cpl-1", "the accompanying program is provided under the terms of this common public license"),
    ("ipl-1", "the accompanying program is provided under the terms of this ibm public license"),
    ("cddl", "the contents of this file are subject to the terms of the common development and distribution license"),
    ("cpal-1", "common public attribution license version 1 0"),
    ("osl-3", "licensed under the open software license version 3 0"),
    ("afl-3", "licensed under the academic free license version 3 0"),
    ("ecl-2", "licensed under the educational community license version 2 0"),
    ("eupl", "this european union public licence the eupl applies to the work"),
    ("cecill", "governed by the cecill license under french law"),
    ("cecill-b", "governed by the cecill b license under french law"),
    ("cecill-c", "governed by the cecill c license under french law"),
    ("mulan-2", "you can use this software according to the terms and conditions of the mulan psl v2"),
    ("lppl", "may be distributed and or modified under the conditions of the latex project public license"),
    ("nasa-1-3", "nasa open source agreement version 1 3"),
    ("qpl-1", "the q public license version 1 0"),
    ("zpl-2-1", "zope public license zpl version 2 1"),
    ("ms-pl", "microsoft public license ms pl"),
    ("ms-rl", "microsoft reciprocal license ms rl"),
    ("bsd-3-clear", "no express or implied licenses to any party s patent rights are granted by this license"),
    ("bsd-2-patent", "each copyright holder and contributor hereby grants to those receiving rights under this license a perpetual worldwide non exclusive"),
    ("sleepycat", "redistributions in any form must be accompanied by information on how to obtain complete source code for"),
    ("ncsa", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files "
             "the software to deal with the software without restriction"),
    ("json", "the software shall be used for good not evil"),
    ("x11", "except as contained in this notice the name of the x consortium shall not be used in advertising"),
    ("upl-1", "obtaining a copy of this software associated documentation and or data collectively the software free of charge and under any and all copyright rights"),
    ("unicode", "permission is hereby granted free of charge to any person obtaining a copy of the unicode data files"),
    ("bitstream-vera", "permission is hereby granted free of charge to any person obtaining a copy of the fonts accompanying this license"),
    ("ofl-1-1", "this font software is licensed under the sil open font license version 1 1"),
    ("ubuntu-font", "this licence allows the licensed fonts to be used studied modified and redistributed freely"),
    ("hpnd", "permission to use copy modify and distribute this software and its documentation for any purpose and without fee is hereby granted"),
    ("ntp", "permission to use copy modify and distribute this software and its documentation for any purpose with or without fee is hereby granted"),
    ("postgresql", "permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted"),
    ("tcl", "the authors hereby grant permission to use copy modify distribute and license this software and its documentation for any purpose"),
    ("w3c", "permission to copy modify and distribute this work with or without modification for any purpose and without fee or royalty is hereby granted"),
    ("zlib", "altered source versions must be plainly marked as such and must not be misrepresented as being the original software"),
    ("openssl", "this product includes software developed by the openssl project for use in the openssl toolkit"),
    ("ssleay", "this product includes cryptographic software written by eric young"),
    ("php-3", "this product includes php software freely available from"),
    ("python-2", "this license agreement is between the python software foundation psf and the individual or organization"),
    ("ruby", "you may make and give away verbatim copies of the source form of the software without restriction"),
    ("perl", "redistribute it and or modify it under the same terms as perl itself"),
    ("artistic-1", "the copyright holder maintains some semblance of artistic control over the development of the package"),
    ("artistic-2", "this license establishes the terms under which a given free software package may be copied modified distributed and or redistributed"),
    ("beerware", "if we meet some day and you think this stuff is worth it you can buy me a beer in return"),
    ("vim", "vim is charityware you can use and copy it as much as you like"),
    ("ijg", "this software is based in part on the work of the independent jpeg group"),
    ("freetype", "the freetype project www freetype org all rights reserved"),
    ("blueoak-1", "this license gives everyone as much permission to work with this software as possible while protecting contributors from liability"),
    ("sqlite-blessing", "the author disclaims copyright to this source code in place of a legal notice here is a blessing"),
    ("bsl-1-1", "the right to copy modify create derivative works redistribute and make non production use of the licensed work"),
    ("elastic-2", "you may not provide the software to third parties as a hosted or managed service"),
    ("sspl-1", "you must make the service source code available via network download to everyone at no charge"),
    ("commons-clause", "the grant of rights under the license will not include and the license does not grant to you the right to sell the software"),
    ("cc0", "has waived all copyright and related or neighboring rights to"),
    ("cc0", "has dedicated the work to the public domain by waiving all of his or her rights to the work worldwide under copyright law"),
    ("odbl", "intended to allow users to freely share modify and use this database while maintaining this same freedom for others"),
    ("odc-by", "intended to allow users to freely share modify and use this database subject only to the attribution requirements"),
    ("pddl", "intended to allow you to freely share modify and use this work for any purpose and without any restrictions"),
    ("ogl-uk-3", "contains public sector information licensed under the open government licence v3 0"),
    ("ogl-uk-2", "contains public sector information licensed under the open government licence v2 0"),
    ("ogl-canada", "contains information licensed under the open government licence canada"),
    ("etalab", "licence ouverte open licence"),
    ("dl-de-by-2", "datenlizenz deutschland namensnennung version 2 0"),
    ("dl-de-zero-2", "datenlizenz deutschland zero version 2 0"),
    ("cdla-permissive-2", "community data license agreement permissive version 2 0"),
    ("cdla-sharing-1", "community data license agreement sharing version 1 0"),
    ("gutenberg", "you may copy it give it away or re use it under the terms of the project gutenberg license"),
    ("acm", "permission to make digital or hard copies of all or part of this work for personal or classroom use is granted without fee"),
    ("ieee", "personal use of this material is permitted permission from ieee must be obtained for all other uses"),
    ("no-reuse", "no part of this publication may be reproduced distributed or transmitted in any form or by any means"),
    ("cc-by-nc-nd", "creativecommons org licenses by nc nd"),
    ("cc-by-nc-sa", "creativecommons org licenses by nc sa"),
    ("cc-by-nc", "creativecommons org licenses by nc"),
    ("cc-by-nd", "creativecommons org licenses by nd"),
    ("cc-by-sa", "creativecommons org licenses by sa"),
    ("cc-by", "creativecommons org licenses by"),
    ("cc0", "creativecommons org publicdomain zero"),
    ("public-domain", "creativecommons org publicdomain mark"),
    ("gpl-3", "gnu org licenses gpl 3 0"),
    ("gpl-2", "gnu org licenses old licenses gpl 2 0"),
    ("lgpl-3", "gnu org licenses lgpl 3 0"),
    ("lgpl-2-1", "gnu org licenses old licenses lgpl 2 1"),
    ("agpl-3", "gnu org licenses agpl 3 0"),
    ("gfdl", "gnu org licenses fdl"),
    ("apache-2", "apache org licenses license 2 0"),
    ("mit", "opensource org licenses mit"),
    ("bsd-2", "opensource org licenses bsd 2 clause"),
    ("bsd-3", "opensource org licenses bsd 3 clause"),
    ("isc", "opensource org licenses isc"),
    ("mpl-2", "mozilla org mpl 2 0"),
    ("epl-1", "eclipse org legal epl v10"),
    ("epl-2", "eclipse org legal epl 2 0"),
    ("boost-1", "boost org license 1 0"),
    ("ofl-1-1", "scripts sil org ofl"),
    ("odbl", "opendatacommons org licenses odbl"),
    ("odc-by", "opendatacommons org licenses by"),
    ("pddl", "opendatacommons org licenses pddl"),
)

# Ways to state a licence, most explicit first, with the trust each deserves.
WORDINGS = (
    ("spdx license identifier (?:{name})", 1.0),
    ("(?:licen[sc]ed|released|distributed|published|available|provided|covered|redistributed) under"
     "(?: the)?(?: terms(?: and conditions)? of(?: the)?)?(?: conditions of(?: the)?)?(?: an?)? (?:{name})(?: licen[sc]e)?", 0.9),
    ("(?:subject to|under) the terms(?: and conditions)? of(?: the| an?)? (?:{name})(?: licen[sc]e)?", 0.8),
    ("(?:subject to|governed by|terms of|under)(?: the| an?)? (?:{name}) licen[sc]e", 0.8),
    ("licen[sc]e (?:is )?(?:{name})", 0.7),
    ("(?:{name}) licen[sc]e", 0.6),
)
BODY_TRUST, TITLE_TRUST = 0.9, 0.5
NOT_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def any_notice() -> str:
    """A pattern for all notices.  Those with the same first letter are tried together, since most words start none."""
    rest: dict[str, list[str]] = {}
    for _, text in NOTICES:
        rest.setdefault(text[0], []).append(text[1:])
    return "|".join(f"{letter}(?:{'|'.join(texts)})" for letter, texts in rest.items())


def signatures() -> list[tuple[str, str, str, float]]:
    """Pattern of the name, whole pattern, label and trust of every signature, in order of priority."""
    def alone(entries: tuple[tuple[str, str], ...], trust: float) -> list[tuple[str, str, str, float]]:
        return [(f" (?:{text})(?= )", f" (?:{text})(?= )", label, trust) for label, text in entries]

    worded = [(f" (?:{name})(?= )", f" {wording.replace('{name}', name)}(?= )", label, trust)
              for wording, trust in WORDINGS for label, name in LICENSES]
    # Few texts hold a notice, so one pattern for all of them is tried first.
    notices = [(f" (?:{any_notice()})(?= )", f" {text}(?= )", label, BODY_TRUST) for label, text in NOTICES]
    return [*notices, *alone(BODIES, BODY_TRUST), *worded, *alone(TITLES, TITLE_TRUST)]


def any_statement() -> str:
    """A pattern that matches wherever a phrase or a signature does."""
    names = "|".join(name for _, name in LICENSES)
    alone = [text for _, text in (*TITLES, *BODIES)]
    return f" (?:{'|'.join([any_notice(), *PHRASES, *alone, *(wording.replace('{name}', names) for wording, _ in WORDINGS)])})(?= )"


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def license_scan(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``n_base``, ``first_word``, ``last_word``,
    ``base_labels``, ``labels`` and ``score``.

    Words are runs of ASCII letters and digits and of all other characters, in lower case.  ``n_base``
    counts the places where a phrase's words stand one after another, ``first_word`` and ``last_word``
    are the first and last of them (NULL if there is none), counted in words from 0.  ``labels`` adds
    what the signatures find; both lists are sorted and joined by commas, and empty if nothing is
    found.  ``score`` is the trust in the most explicit statement, 0 without any.

    NULL texts count as empty.  Repeated rows and NULL ids are kept.  Other columns are ignored.
    """
    words = F.trim(F.regexp_replace(F.lower(F.coalesce(F.col("text").cast("string"), F.lit(""))), NOT_WORDS, " "))
    table = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.concat(F.lit(" "), words, F.lit(" ")).alias("words"))
    table = table.withColumns({
        "n_words": F.when(F.length("words") > 2, _spaces(F.col("words")) - 1).otherwise(0).cast("long"),
        # Only texts with a statement are looked at again.
        "suspect": F.when(F.col("words").rlike(any_statement()), F.col("words"))})

    places = F.array(*(F.struct(
        F.regexp_count("suspect", F.lit(f" {phrase}(?= )")).alias("n"),
        F.expr(f"instr(suspect, ' {phrase} ') - 1").alias("first"),
        (F.length("suspect") - F.length(F.element_at(F.split("suspect", f" {phrase}(?= )", -1), -1))
         - len(phrase) - 1).alias("last"),
        F.lit(label).alias("label")) for phrase, label in PHRASES.items()))
    found = F.filter(places, lambda p: p["n"] > 0)
    table = table.withColumn("base", F.when(F.col("suspect").isNotNull(), found))

    by_name: dict[str, list[Column]] = {}
    for priority, (name, pattern, label, trust) in enumerate(signatures()):
        by_name.setdefault(name, []).append(F.struct(
            F.lit(priority).alias("priority"), F.lit(pattern).alias("pattern"), F.lit(label).alias("label"), F.lit(trust).alias("trust")))
    named = F.filter(F.array(*(F.struct(F.lit(name).alias("name"), F.array(*rules).alias("rules")) for name, rules in by_name.items())),
                     lambda entry: F.regexp_like("suspect", entry["name"]))
    rules = F.array_sort(F.flatten(F.transform(named, lambda entry: entry["rules"])))
    stretches = F.array().cast("array<struct<low:int,high:int>>")
    start = F.struct(stretches.alias("claimed"), F.array().cast("array<string>").alias("labels"), F.lit(0.0).alias("trust"))

    def matches(pattern: Column) -> Column:
        """Start and end of each match, from the lengths of the matches and of the text between them."""
        found = F.regexp_extract_all("suspect", pattern, F.lit(0))
        sizes = F.zip_with(F.slice(F.split("suspect", pattern, -1), 1, F.size(found)), found, lambda gap, match: F.struct(
            F.length(gap).alias("gap"), F.length(match).alias("match")))
        return F.aggregate(sizes, F.struct(F.lit(0).alias("at"), stretches.alias("all")), lambda done, size: F.struct(
            (done["at"] + size["gap"] + size["match"]).alias("at"),
            F.array_append(done["all"], F.struct((done["at"] + size["gap"]).alias("low"), (done["at"] + size["gap"] + size["match"]).alias("high")))
            .alias("all")), lambda done: done["all"])

    def claim(state: Column, rule: Column) -> Column:
        new = F.filter(matches(rule["pattern"]), lambda m: ~F.exists(
            state["claimed"], lambda c: (c["low"] <= m["low"]) & (m["high"] <= c["high"])))
        return F.when(F.regexp_like("suspect", rule["pattern"]) & (F.size(new) > 0), F.struct(
            F.concat(state["claimed"], new).alias("claimed"),
            F.array_append(state["labels"], rule["label"]).alias("labels"),
            F.greatest(state["trust"], rule["trust"]).alias("trust"))).otherwise(state)

    table = table.withColumn("more", F.when(F.col("suspect").isNotNull(), F.aggregate(rules, start, claim)))
    base_labels = F.coalesce(F.array_sort(F.array_distinct(F.transform("base", lambda p: p["label"]))),
                             F.array().cast("array<string>"))

    def word_of(offset: Column) -> Column:
        return _spaces(F.substring(F.col("suspect"), F.lit(1), offset)).cast("long")

    return table.select(
        "doc_id", "n_words",
        F.coalesce(F.aggregate("base", F.lit(0), lambda a, p: a + p["n"]), F.lit(0)).cast("long").alias("n_base"),
        word_of(F.array_min(F.transform("base", lambda p: p["first"]))).alias("first_word"),
        word_of(F.array_max(F.transform("base", lambda p: p["last"]))).alias("last_word"),
        F.array_join(base_labels, ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_distinct(F.concat(
            base_labels, F.coalesce(F.col("more.labels"), F.array().cast("array<string>"))))), ",").alias("labels"),
        F.when(F.size(base_labels) > 0, 1.0).otherwise(F.coalesce("more.trust", F.lit(0.0))).alias("score"))
