"""Signature rules for licence detection.

Patterns match whole words in normalised text: lower-cased, with all ASCII punctuation collapsed to single spaces, so
"GPL-2.0" becomes "gpl 2 0". Each entry is a (label, keywords, pattern) tuple, and every match must contain at least
one of the keywords. Quoted phrases come from the published licence texts and their standard notices.
"""

from __future__ import annotations

from typing import NamedTuple


class LicenseRule(NamedTuple):
    """A `pattern` applied only to texts containing one of `keywords` as a word. Higher `priority` wins on overlap."""

    label: str
    keywords: tuple[str, ...]
    pattern: str
    priority: int = 2
    confidence: float = 0.8


_LICENSE = "licen[cs]e"
_VERSION = "(?:v|v |ver |version )?"
_SPDX = "spdx license identifier"
_NC = "(?:nc|non ?commercial)"
_ND = "(?:nd|no ?deriv(?:s|atives|ative works))"
_SA = "(?:sa|share ?alike)"

# Statements that a licence does not apply. These take priority over the licence name they contain.
_NEGATION_RULES = [
    (
        "denied",
        "gpl lgpl agpl",
        "(?:not|no longer) (?:licen[cs]ed|released|distributed) under the (?:gnu )?[al]?gpl",
    ),
    (
        "denied",
        "mit apache bsd",
        "(?:not|no longer) (?:licen[cs]ed|released|distributed) under the (?:mit|apache|bsd)",
    ),
    (
        "denied",
        "commons",
        "not (?:covered by|included in|licen[cs]ed under) (?:a |the |this )?creative commons",
    ),
    ("denied", "domain", "(?:not|no longer) in the public domain"),
]

# SPDX identifiers and URLs that identify a licence unambiguously.
_IDENTIFIER_RULES = [
    ("0bsd", "spdx", f"{_SPDX} 0bsd"),
    ("afl", "spdx", f"{_SPDX} afl"),
    ("agpl-3.0", "spdx", f"{_SPDX} agpl 3 0"),
    ("apache-2.0", "spdx", f"{_SPDX} apache 2 0"),
    ("artistic", "spdx", f"{_SPDX} artistic"),
    ("boost", "spdx", f"{_SPDX} bsl 1 0"),
    ("bsd-2-clause", "spdx", f"{_SPDX} bsd 2 clause"),
    ("bsd-3-clause", "spdx", f"{_SPDX} bsd 3 clause"),
    ("bsd-4-clause", "spdx", f"{_SPDX} bsd 4 clause"),
    ("busl", "spdx", f"{_SPDX} busl"),
    ("cc0", "spdx", f"{_SPDX} cc0"),
    ("cddl", "spdx", f"{_SPDX} cddl"),
    ("epl", "spdx", f"{_SPDX} epl"),
    ("eupl", "spdx", f"{_SPDX} eupl"),
    ("gfdl", "spdx", f"{_SPDX} gfdl"),
    ("gpl-2.0", "spdx", f"{_SPDX} gpl 2 0"),
    ("gpl-3.0", "spdx", f"{_SPDX} gpl 3 0"),
    ("isc", "spdx", f"{_SPDX} isc"),
    ("lgpl-2.1", "spdx", f"{_SPDX} lgpl 2 1"),
    ("lgpl-3.0", "spdx", f"{_SPDX} lgpl 3 0"),
    ("mit-0", "spdx", f"{_SPDX} mit 0"),
    ("mit", "spdx", f"{_SPDX} mit"),
    ("mpl-2.0", "spdx", f"{_SPDX} mpl 2 0"),
    ("ofl", "spdx", f"{_SPDX} ofl"),
    ("unlicense", "spdx", f"{_SPDX} unlicense"),
    ("zlib", "spdx", f"{_SPDX} zlib"),
    (
        "cc-by-nc-nd",
        "creativecommons",
        "creativecommons org licenses by (?:nc nd|nd nc)",
    ),
    ("cc-by-nc-sa", "creativecommons", "creativecommons org licenses by nc sa"),
    ("cc-by-nc", "creativecommons", "creativecommons org licenses by nc"),
    ("cc-by-nd", "creativecommons", "creativecommons org licenses by nd"),
    ("cc-by-sa", "creativecommons", "creativecommons org licenses by sa"),
    ("cc-by", "creativecommons", "creativecommons org licenses by"),
    ("cc0", "creativecommons", "creativecommons org publicdomain zero"),
    (
        "public-domain",
        "creativecommons",
        "creativecommons org (?:publicdomain mark|licenses publicdomain)",
    ),
    ("apache-2.0", "apache", "apache org licenses license 2 0"),
    ("agpl", "gnu", "gnu org licenses agpl"),
    ("lgpl", "gnu", "gnu org (?:licenses lgpl|copyleft lesser)"),
    ("gpl", "gnu", "gnu org (?:licenses|copyleft) gpl"),
    ("gfdl", "gnu", "gnu org (?:licenses|copyleft) fdl"),
    ("mit", "opensource", "opensource org licenses? mit"),
    ("isc", "opensource", "opensource org licenses? isc"),
    ("bsd-2-clause", "opensource", "opensource org licenses? bsd 2 clause"),
    ("bsd-3-clause", "opensource", "opensource org licenses? bsd 3 clause"),
    ("mpl-2.0", "mozilla", "mozilla org (?:en us )?mpl 2 0"),
    ("epl", "eclipse", "eclipse org legal epl"),
    ("boost", "boost", "boost org license 1 0"),
    ("odbl", "opendatacommons", "opendatacommons org licenses odbl"),
    ("odc-by", "opendatacommons", "opendatacommons org licenses by"),
    ("pddl", "opendatacommons", "opendatacommons org licenses pddl"),
    ("ofl", "ofl", "scripts sil org ofl"),
    ("unlicense", "unlicense", "unlicense org"),
]

# Clauses quoted from the licence texts.
_CLAUSE_RULES = [
    (
        "mit",
        "hereby",
        "permission is hereby granted free of charge to any person obtaining a copy of this software",
    ),
    (
        "mit",
        "portions",
        "shall be included in all copies or substantial portions of the software",
    ),
    (
        "boost",
        "hereby",
        "permission is hereby granted free of charge to any person or organization obtaining",
    ),
    (
        "ofl",
        "hereby",
        "permission is hereby granted free of charge to any person obtaining a copy of the font",
    ),
    (
        "isc",
        "hereby",
        "distribute this software for any purpose with or without fee is hereby granted",
    ),
    (
        "hpnd",
        "hereby",
        "software and its documentation for any purpose and without fee is hereby granted",
    ),
    (
        "bsd",
        "redistribution",
        "redistribution and use in source and binary forms with or without modification",
    ),
    (
        "bsd-3-clause",
        "endorse",
        "contributors may be used to endorse or promote products derived from this software",
    ),
    (
        "bsd-4-clause",
        "advertising",
        "all advertising materials mentioning features or use of this software",
    ),
    (
        "apache-2.0",
        "asf",
        "licensed to the apache software foundation asf under one or more",
    ),
    (
        "mpl-2.0",
        "mozilla",
        "this source code form is subject to the terms of the mozilla public license",
    ),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
    (
        "unlicense",
        "unencumbered",
        "this is free and unencumbered software released into the public domain",
    ),
    ("beerware", "beer", "you think this stuff is worth it you can buy me a beer"),
    ("json", "evil", "the software shall be used for good not evil"),
    (
        "fsf-all-permissive",
        "royalty",
        "with or without modification are permitted in any medium without royalty",
    ),
    ("gfdl", "invariant", "with no invariant sections (?:with )?no front cover texts"),
    (
        "cc0",
        "neighboring",
        "(?:waived|dedicated) all copyright and related (?:or|and) neighboring rights",
    ),
    ("artistic", "perl", "under the same terms as perl itself"),
    (
        "postgresql",
        "hereby",
        "for any purpose without fee and without a written agreement is hereby granted",
    ),
    (
        "public-domain",
        "disclaims",
        "the author disclaims copyright to this source code",
    ),
]

# Licence names. A longer name suppresses any shorter names it contains.
_NAME_RULES = [
    ("cc-by-nc-nd", "cc", f"cc by {_NC} {_ND}"),
    ("cc-by-nc-sa", "cc", f"cc by {_NC} {_SA}"),
    ("cc-by-nc", "cc", f"cc by {_NC}"),
    ("cc-by-nd", "cc", f"cc by {_ND}"),
    ("cc-by-sa", "cc", f"cc by {_SA}"),
    ("cc-by", "cc", "cc by"),
    ("cc-by-nc-nd", "attribution", f"(?:creative commons )?attribution {_NC} {_ND}"),
    ("cc-by-nc-sa", "attribution", f"(?:creative commons )?attribution {_NC} {_SA}"),
    ("cc-by-nc", "attribution", f"(?:creative commons )?attribution {_NC}"),
    ("cc-by-nd", "attribution", f"(?:creative commons )?attribution {_ND}"),
    ("cc-by-sa", "attribution", f"(?:creative commons )?attribution {_SA}"),
    ("cc-by", "attribution", "creative commons attribution"),
    (
        "cc-by-nc",
        "namensnennung",
        "(?:creative commons )?namensnennung (?:nicht ?kommerziell|keine kommerzielle)",
    ),
    (
        "cc-by-nd",
        "namensnennung",
        "(?:creative commons )?namensnennung keine ?bearbeitung(?:en)?",
    ),
    (
        "cc-by-sa",
        "namensnennung",
        "(?:creative commons )?namensnennung weitergabe unter gleichen bedingungen",
    ),
    ("cc-by", "namensnennung", "creative commons namensnennung"),
    (
        "cc-by-nc",
        "attribution",
        "(?:creative commons )?attribution pas d[ ’]utilisation commerciale",
    ),
    (
        "cc-by-nd",
        "attribution",
        "(?:creative commons )?attribution pas de modification",
    ),
    (
        "cc-by-sa",
        "attribution",
        "(?:creative commons )?attribution partage dans les mêmes conditions",
    ),
    (
        "cc-by-nc",
        "atribución reconocimiento",
        "(?:creative commons )?(?:atribución|reconocimiento) no ?comercial",
    ),
    (
        "cc-by-sa",
        "atribución reconocimiento",
        "(?:creative commons )?(?:atribución|reconocimiento) compartir ?igual",
    ),
    ("cc-by", "commons", "creative commons (?:atribución|reconocimiento)"),
    ("cc0", "cc0", "cc0(?: 1 0)?(?: universal)?"),
    ("cc0", "commons cc", "(?:creative commons|cc) zero"),
    (
        "agpl-3.0",
        "affero",
        f"(?:gnu )?affero (?:general public {_LICENSE}|gpl) {_VERSION}3",
    ),
    ("agpl", "affero", f"(?:gnu )?affero (?:general public {_LICENSE}|gpl)"),
    ("agpl-3.0", "agpl agplv3", f"agplv3|agpl {_VERSION}3"),
    (
        "lgpl-3.0",
        "lesser",
        f"(?:gnu )?lesser (?:general public {_LICENSE}|gpl) {_VERSION}3",
    ),
    (
        "lgpl-2.1",
        "lesser",
        f"(?:gnu )?lesser (?:general public {_LICENSE}|gpl) {_VERSION}2 1",
    ),
    ("lgpl", "lesser", f"(?:gnu )?lesser (?:general public {_LICENSE}|gpl)"),
    ("lgpl", "license licence", f"(?:gnu )?library general public {_LICENSE}"),
    ("lgpl-3.0", "lgpl lgplv3", f"lgplv3|lgpl {_VERSION}3"),
    ("lgpl-2.1", "lgpl lgplv2", f"lgplv2 1|lgpl {_VERSION}2 1"),
    (
        "gpl-3.0",
        "gnu",
        "gnu general public license as published by the free software foundation (?:either )?version 3",
    ),
    (
        "gpl-2.0",
        "gnu",
        "gnu general public license as published by the free software foundation (?:either )?version 2",
    ),
    ("gpl-3.0", "gnu", f"gnu (?:general public {_LICENSE}|gpl) {_VERSION}3"),
    ("gpl-2.0", "gnu", f"gnu (?:general public {_LICENSE}|gpl) {_VERSION}2"),
    ("gpl-3.0", "gpl gplv3", f"gplv3|gpl {_VERSION}3"),
    ("gpl-2.0", "gpl gplv2", f"gplv2|gpl {_VERSION}2"),
    ("gpl", "gnu", f"gnu (?:(?:general )?public {_LICENSE}|gpl)"),
    ("gpl", "license", "general public license"),
    (
        "gpl",
        "gnu",
        "licence publique générale gnu|licencia pública general (?:de )?gnu",
    ),
    ("gfdl", "gnu gfdl", f"gfdl|gnu (?:free documentation {_LICENSE}|fdl)"),
    ("apache-2.0", "apache", f"apache (?:software )?{_LICENSE} {_VERSION}2(?: 0)?"),
    ("apache-2.0", "apache", f"apache {_VERSION}2(?: 0)? {_LICENSE}d?"),
    ("apache-1.1", "apache", f"apache (?:software )?{_LICENSE} {_VERSION}1 1"),
    ("apache", "apache", f"apache (?:software )?{_LICENSE}d?"),
    ("mit-0", "attribution", "mit no attribution"),
    (
        "mit",
        "license licence licensed licenced",
        f"(?:mit|expat) (?:x11 |style )?{_LICENSE}d?",
    ),
    ("mit", "license licence licencia", f"(?:{_LICENSE}|licencia) mit"),
    ("mit", "lizenz", "unter der mit lizenz"),
    ("x11", "x11", f"x11 {_LICENSE}"),
    ("0bsd", "bsd 0bsd", f"0bsd|bsd zero clause|zero clause bsd(?: {_LICENSE})?"),
    (
        "bsd-2-clause",
        "bsd",
        f"bsd (?:2|two) clause|(?:(?:2|two) clause|simplified) bsd(?: {_LICENSE})?",
    ),
    ("bsd-2-clause", "freebsd", f"freebsd {_LICENSE}"),
    (
        "bsd-3-clause",
        "bsd",
        f"bsd (?:3|three) clause|(?:3|three) clause bsd(?: {_LICENSE})?",
    ),
    ("bsd-3-clause", "bsd", f"(?:new|modified|revised) bsd {_LICENSE}"),
    (
        "bsd-4-clause",
        "bsd",
        f"bsd (?:4|four) clause|(?:(?:4|four) clause|original) bsd {_LICENSE}",
    ),
    ("bsd", "bsd", f"bsd (?:style |like )?{_LICENSE}d?"),
    ("isc", "isc", f"isc {_LICENSE}d?"),
    ("mpl-2.0", "mozilla mpl", f"(?:mozilla public {_LICENSE}|mpl) {_VERSION}2 0"),
    ("mpl-1.1", "mozilla mpl", f"(?:mozilla public {_LICENSE}|mpl) {_VERSION}1 1"),
    ("mpl", "mozilla", f"mozilla public {_LICENSE}"),
    ("epl", "eclipse epl", f"eclipse public {_LICENSE}|epl {_VERSION}[12] 0"),
    ("bsd-3-clause", "eclipse", f"eclipse distribution {_LICENSE}"),
    ("cddl", "license cddl", "common development and distribution license|cddl 1 [01]"),
    ("cpl", "license", "common public license"),
    ("cpal", "attribution", "common public attribution license"),
    ("eupl", "license licence eupl", f"european union public {_LICENSE}|eupl"),
    ("cecill", "cecill", f"cecill (?:[bc] )?{_LICENSE}|licence cecill"),
    (
        "artistic",
        "artistic",
        f"(?:perl|clarified) artistic {_LICENSE}|artistic {_LICENSE} {_VERSION}[12] 0",
    ),
    ("afl", "academic", f"academic free {_LICENSE}"),
    ("osl", "license", "open software license"),
    ("ecl", "educational", f"educational community {_LICENSE}"),
    ("boost", "boost", f"boost software {_LICENSE}"),
    ("zlib", "zlib", f"zlib (?:libpng )?{_LICENSE}"),
    ("python", "python psf", f"(?:python software foundation|psf) {_LICENSE}"),
    ("php", "php", f"php {_LICENSE}"),
    ("ruby", "ruby", f"ruby {_LICENSE}"),
    ("postgresql", "postgresql", f"postgresql {_LICENSE}"),
    ("openssl", "openssl", f"openssl {_LICENSE}"),
    ("openldap", "openldap", f"openldap public {_LICENSE}"),
    ("ncsa", "ncsa", f"ncsa (?:open source )?{_LICENSE}"),
    ("lppl", "latex lppl", f"latex project public {_LICENSE}|lppl"),
    ("ms-pl", "microsoft", f"microsoft public {_LICENSE}"),
    ("ms-rl", "reciprocal", f"microsoft reciprocal {_LICENSE}"),
    ("rpl", "reciprocal", f"reciprocal public {_LICENSE}"),
    ("apsl", "license", "apple public source license"),
    ("ipl", "ibm", f"ibm public {_LICENSE}"),
    ("npl", "netscape", f"netscape public {_LICENSE}"),
    ("qpl", "license", "q public license"),
    ("zpl", "zope", f"zope public {_LICENSE}"),
    ("upl", "permissive", f"universal permissive {_LICENSE}"),
    ("mulan", "mulan", f"mulan (?:psl|permissive software {_LICENSE})"),
    ("blue-oak", "oak", f"blue oak model {_LICENSE}"),
    ("nasa", "nasa", "nasa open source agreement"),
    ("sleepycat", "sleepycat", f"sleepycat (?:public )?{_LICENSE}"),
    ("unicode", "unicode", f"unicode (?:inc )?{_LICENSE}"),
    (
        "w3c",
        "w3c",
        f"w3c (?:software (?:and document|notice and)|software|document) {_LICENSE}",
    ),
    ("vim", "vim", f"vim {_LICENSE}"),
    ("ofl", "font", f"(?:sil )?open font {_LICENSE}"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("beerware", "beerware ware", f"beer ?ware {_LICENSE}"),
    ("unlicense", "unlicense", "the unlicense"),
    ("cern-ohl", "cern", f"cern (?:ohl|open hardware {_LICENSE})"),
    ("odbl", "odbl database", f"odbl|open database {_LICENSE}"),
    ("odc-by", "odc commons", f"odc by|open data commons attribution {_LICENSE}"),
    ("pddl", "dedication", f"public domain dedication (?:and )?{_LICENSE}"),
    (
        "cdla",
        "license cdla",
        "community data license agreement|cdla (?:permissive|sharing)",
    ),
    (
        "open-government",
        "license licence",
        f"open (?:government|parliament) {_LICENSE}",
    ),
    ("etalab", "ouverte", "licence ouverte"),
    ("dl-de", "datenlizenz", "datenlizenz deutschland"),
    ("free-art", "license licence", f"free art {_LICENSE}|licence art libre"),
    ("open-publication", "license", "open (?:publication|content) license"),
    ("open-game", "license", "open gam(?:e|ing) license"),
    ("openrail", "openrail license", "openrail|(?:open rail m|responsible ai) license"),
    ("busl", "license", "business source license"),
    ("sspl", "license sspl", "server side public license|sspl"),
    ("elastic", "elastic", f"elastic {_LICENSE}"),
    ("fsl", "license", "functional source license"),
    (
        "polyform",
        "polyform",
        "polyform (?:noncommercial|strict|shield|perimeter|small business|free trial)",
    ),
    ("commons-clause", "commons", "commons clause"),
    ("hippocratic", "hippocratic", f"hippocratic {_LICENSE}"),
    (
        "public-domain",
        "domain",
        "(?:released|placed|dedicated|put) (?:in|into|to) the public domain",
    ),
    (
        "public-domain",
        "domain",
        "this (?:work|file|image|text|article|code|software) is in the public domain",
    ),
]

# Terms of use that do not name a licence.
_TERM_RULES = [
    ("reserved", "reserved", "all rights reserved"),
    ("reserved", "reserved", "all (?:other rights(?: are)?|rights are) reserved"),
    ("reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("reserved", "réservés", "tous droits réservés"),
    (
        "reserved",
        "reservados",
        "todos los derechos reservados|reservados todos los derechos",
    ),
    ("reserved", "reservados", "todos os direitos reservados"),
    ("reserved", "riservati", "tutti i diritti (?:sono )?riservati"),
    ("reserved", "voorbehouden", "alle rechten voorbehouden"),
    ("reserved", "zastrzeżone", "wszelkie prawa zastrzeżone"),
    ("reserved", "защищены", "все права защищены"),
    ("no-copying", "reproduced", "no part of this [^ ]+ may be reproduced"),
    (
        "no-copying",
        "redistributed",
        "may not be published broadcast rewritten or redistributed",
    ),
    (
        "no-copying",
        "prohibited",
        "unauthori[sz]ed (?:copying|reproduction|distribution)(?: [^ ]+){0,10}? prohibited",
    ),
    (
        "no-copying",
        "permission",
        "(?:may|must) not be (?:copied|reproduced)(?: [^ ]+){0,10}? written permission",
    ),
    ("no-copying", "interdite", "reproduction (?:est )?(?:strictement )?interdite"),
    ("no-copying", "prohibida", "prohibida (?:la|su) reproducción"),
    ("no-copying", "nachdruck", "nachdruck (?:verboten|nur mit genehmigung)"),
    (
        "proprietary",
        "proprietary",
        "proprietary and confidential|confidential and proprietary",
    ),
    ("proprietary", "license licence", f"end user {_LICENSE} agreement"),
    (
        "non-commercial",
        "commercial noncommercial",
        "for (?:personal (?:and )?)?non ?commercial (?:use|purposes) only",
    ),
    (
        "non-commercial",
        "commercial",
        "(?:may|must) not be used for (?:any )?commercial purposes?",
    ),
    ("research-only", "research", "for (?:academic )?research (?:use|purposes) only"),
    (
        "no-training",
        "train training",
        "not be used (?:to train|for training) (?:ai|machine learning|language models)",
    ),
    ("no-training", "mining", "including (?:those |rights )?for text and data mining"),
]

# Weak signals that some licence applies. Any overlapping match from the rules above suppresses them.
_HINT_RULES = [
    ("creative-commons", "commons", "creative commons"),
    ("creative-commons", "reserved", "some rights reserved"),
    ("public-domain", "domain gemeinfrei", "public domain|gemeinfrei"),
    ("agpl", "agpl", "(?:licen[cs]ed under (?:the )?)?agpl"),
    ("lgpl", "lgpl", "(?:licen[cs]ed under (?:the )?)?lgpl"),
    ("gpl", "gpl", "(?:licen[cs]ed under (?:the )?)?gpl"),
    ("copyright", "copyright ©", "(?:copyright(?: c| ©)?|©) (?:19|20)[0-9]{2}"),
    (
        "unrecognised",
        "licensed licenced",
        "licen[cs]ed under (?:the terms of )?(?:the |an? )?[^ ]+",
    ),
    (
        "unrecognised",
        "license licence",
        f"(?:released|distributed|available) under(?: [^ ]+){{1,6}}? {_LICENSE}",
    ),
    ("unrecognised", "spdx", f"{_SPDX} [^ ]+"),
]

# Each tier is a (rules, priority, confidence) tuple.
_RULE_TIERS = [
    (_NEGATION_RULES, 4, 0.6),
    (_IDENTIFIER_RULES, 3, 1.0),
    (_CLAUSE_RULES, 3, 0.95),
    (_NAME_RULES, 2, 0.85),
    (_TERM_RULES, 2, 0.7),
    (_HINT_RULES, 1, 0.3),
]

RULES = tuple(
    LicenseRule(label, tuple(keywords.split()), pattern, priority, confidence)
    for tier_rules, priority, confidence in _RULE_TIERS
    for label, keywords, pattern in tier_rules
)
