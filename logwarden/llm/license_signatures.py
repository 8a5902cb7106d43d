"""Signatures for detecting public licenses and rights-reserved notices.

Each entry is (label, keywords, pattern). A pattern is a regular expression over whole lowercase
words joined by single spaces, so "Apache-2.0" becomes ``apache 2 0``. It only runs on texts that
contain one of its space-separated keywords, so every match must include one. Earlier entries win
ties.
"""

from dataclasses import dataclass
from enum import IntEnum


class Evidence(IntEnum):
    """Strength of evidence that a license applies; also the priority for overlapping matches."""

    HINT = 1
    NAME = 2
    TAG = 3
    WORDING = 4


@dataclass(frozen=True)
class Signature:
    """A license detection rule. Matches of a ``base`` signature are reported even if suppressed."""

    label: str
    keywords: tuple[str, ...]
    pattern: str
    evidence: Evidence
    base: bool = False


_LICENSE = "licen[cs]e"
_VERSION = "(?:version |ver |v ?)?"
_JOINED_VERSION = f"(?:v| {_VERSION})?"
_SPDX = "spdx license identifier"
_CC = "creative commons attribution"
_CC_SITE = "creativecommons org"
_OSI_SITE = "opensource org licenses?"
_GNU_SITE = "gnu org (?:licenses|copyleft)(?: old licenses)?"
_NC = "non ?commercial"
_SA = "share ?alike"
_ND = "no ?deriv(?:s|atives|ative works)"

_BASE_PHRASES = (
    ("cc-by", "cc", "cc by"),
    ("gpl", "general", "general public license"),
    ("reserved", "reserved", "all rights reserved"),
)

# Excerpts from license texts and their standard notices.
_LICENSE_TEXTS = (
    (
        "mit",
        "hereby",
        "permission is hereby granted free of charge to any person obtaining a copy",
    ),
    (
        "mit",
        "substantial",
        "shall be included in all copies or substantial portions of the",
    ),
    (
        "x11",
        "consortium",
        "the name of the x consortium shall not be used in advertising",
    ),
    (
        "isc",
        "fee",
        "distribute this software for any purpose with or without fee is hereby",
    ),
    (
        "bsd",
        "redistribution",
        "redistribution and use in source and binary forms with or without",
    ),
    (
        "bsd",
        "redistributions",
        "redistributions of source code must retain the above copyright",
    ),
    (
        "bsd-3-clause",
        "endorse",
        "be used to endorse or promote products derived from this",
    ),
    (
        "bsd-4-clause",
        "advertising",
        "all advertising materials mentioning features or use of this",
    ),
    (
        "apache-2.0",
        "compliance",
        "you may not use this file except in compliance with the license",
    ),
    (
        "apache-2.0",
        "asf",
        "licensed to the apache software foundation asf under one or more",
    ),
    ("gpl", "copyleft", "the gnu general public license is a free copyleft license"),
    ("gpl", "gnu", "you should have received a copy of the gnu general public license"),
    (
        "lgpl",
        "gnu",
        "received a copy of the gnu (?:lesser|library) general public license",
    ),
    ("agpl", "affero", "received a copy of the gnu affero general public license"),
    (
        "gpl-2.0",
        "gnu",
        "gnu general public license as published by (?:[^ ]+ ){4,5}version 2",
    ),
    (
        "gpl-3.0",
        "gnu",
        "gnu general public license as published by (?:[^ ]+ ){4,5}version 3",
    ),
    ("gfdl", "invariant", "with no invariant sections (?:with )?no front cover texts"),
    (
        "mpl-2.0",
        "mozilla",
        "this source code form is subject to the terms of the mozilla public",
    ),
    ("mpl-2.0", "mpl", "if a copy of the mpl was not distributed with this file"),
    (
        "mpl-1.1",
        "mozilla",
        "the contents of this file are subject to the mozilla public license",
    ),
    (
        "bsl-1.0",
        "hereby",
        "hereby granted free of charge to any person or organization obtaining",
    ),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
    ("zlib", "plainly", "altered source versions must be plainly marked as such"),
    (
        "unlicense",
        "unencumbered",
        "free and unencumbered software released into the public domain",
    ),
    (
        "cc0-1.0",
        "waived",
        "has waived all copyright and related or neighbou?ring rights",
    ),
    ("beerware", "beer", "you think this stuff is worth it you can buy me a beer"),
    ("json", "evil", "the software shall be used for good not evil"),
    ("ncsa", "restriction", "to deal with the software without restriction"),
    (
        "postgresql",
        "fee",
        "for any purpose without fee and without a written agreement is hereby",
    ),
    (
        "hpnd",
        "fee",
        "its documentation for any purpose and without fee is hereby granted",
    ),
    (
        "fsfap",
        "royalty",
        "are permitted in any medium without royalty provided the copyright",
    ),
    ("fsful", "unlimited", "gives unlimited permission to copy (?:and or )?distribute"),
    ("ofl", "font", "neither the font software nor any of its individual components"),
    ("blessing", "blessing", "in place of a legal notice here is a blessing"),
    ("artistic", "semblance", "maintains some semblance of artistic control"),
    ("openssl", "openssl", "includes software developed by the openssl project"),
    (
        "fair",
        "instrument",
        "usage of the works is permitted provided that this instrument is",
    ),
    (
        "ogl",
        "sector",
        "contains public sector information licensed under the open government",
    ),
    ("reserved", "reproduced", "no part of this (?:[^ ]+ ){1,3}may be reproduced"),
    (
        "reserved",
        "rewritten",
        "may not be published broadcast rewritten or redistributed",
    ),
    (
        "proprietary",
        "copying",
        "unauthori[sz]ed copying of this (?:[^ ]+ ){1,4}is strictly",
    ),
    ("proprietary", "unpublished", "this is unpublished proprietary source code"),
)

# SPDX tags and license URLs.
_TAGS = (
    ("mit-0", "spdx", f"{_SPDX} mit 0"),
    ("mit", "spdx", f"{_SPDX} mit"),
    ("isc", "spdx", f"{_SPDX} isc"),
    ("0bsd", "spdx", f"{_SPDX} 0bsd"),
    ("bsd-2-clause", "spdx", f"{_SPDX} bsd 2 clause"),
    ("bsd-3-clause", "spdx", f"{_SPDX} bsd 3 clause"),
    ("apache-2.0", "spdx", f"{_SPDX} apache 2 0"),
    ("gpl-2.0", "spdx", f"{_SPDX} gpl 2 0(?: only| or later)?"),
    ("gpl-3.0", "spdx", f"{_SPDX} gpl 3 0(?: only| or later)?"),
    ("lgpl-2.1", "spdx", f"{_SPDX} lgpl 2 1(?: only| or later)?"),
    ("lgpl-3.0", "spdx", f"{_SPDX} lgpl 3 0(?: only| or later)?"),
    ("agpl-3.0", "spdx", f"{_SPDX} agpl 3 0(?: only| or later)?"),
    ("mpl-2.0", "spdx", f"{_SPDX} mpl 2 0"),
    ("epl-2.0", "spdx", f"{_SPDX} epl 2 0"),
    ("bsl-1.0", "spdx", f"{_SPDX} bsl 1 0"),
    ("zlib", "spdx", f"{_SPDX} zlib"),
    ("unlicense", "spdx", f"{_SPDX} unlicense"),
    ("cc0-1.0", "spdx", f"{_SPDX} cc0 1 0"),
    ("cc-by-nc-nd", "creativecommons", f"{_CC_SITE} licenses by (?:nc nd|nd nc)"),
    ("cc-by-nc-sa", "creativecommons", f"{_CC_SITE} licenses by nc sa"),
    ("cc-by-nc", "creativecommons", f"{_CC_SITE} licenses by nc"),
    ("cc-by-nd", "creativecommons", f"{_CC_SITE} licenses by nd"),
    ("cc-by-sa", "creativecommons", f"{_CC_SITE} licenses by sa"),
    ("cc-by", "creativecommons", f"{_CC_SITE} licenses by"),
    ("cc0-1.0", "creativecommons", f"{_CC_SITE} publicdomain zero"),
    (
        "public-domain",
        "creativecommons",
        f"{_CC_SITE} (?:publicdomain mark|licenses publicdomain)",
    ),
    ("apache-2.0", "apache", "apache org licenses license 2 0"),
    ("apache-1.1", "apache", "apache org licenses license 1 1"),
    ("mit", "opensource", f"{_OSI_SITE} mit"),
    ("mit", "mit", "mit license org"),
    ("isc", "opensource", f"{_OSI_SITE} isc"),
    ("bsd-2-clause", "opensource", f"{_OSI_SITE} bsd (?:2 clause|license)"),
    ("bsd-3-clause", "opensource", f"{_OSI_SITE} bsd 3 clause"),
    ("gpl-2.0", "gnu", f"{_GNU_SITE} gpl 2 0"),
    ("gpl-3.0", "gnu", f"{_GNU_SITE} gpl 3 0"),
    ("gpl", "gnu", f"{_GNU_SITE} gpl"),
    ("lgpl", "gnu", f"{_GNU_SITE} (?:lgpl|lesser)"),
    ("agpl", "gnu", f"{_GNU_SITE} agpl"),
    ("gfdl", "gnu", f"{_GNU_SITE} fdl"),
    ("mpl-2.0", "mozilla", "mozilla org (?:en us )?mpl 2 0"),
    ("epl-1.0", "eclipse", "eclipse org legal epl v10"),
    ("epl-2.0", "eclipse", "eclipse org legal epl (?:2 0|v20)"),
    ("bsl-1.0", "boost", "boost org license 1 0"),
    ("unlicense", "unlicense", "unlicense org"),
    ("wtfpl", "wtfpl", "wtfpl net"),
    ("ofl", "sil openfontlicense", "scripts sil org ofl|openfontlicense org"),
    ("odbl", "opendatacommons", "opendatacommons org licenses odbl"),
    ("odc-by", "opendatacommons", "opendatacommons org licenses by"),
    ("pddl", "opendatacommons", "opendatacommons org licenses pddl"),
    ("ogl", "nationalarchives", "nationalarchives gov uk doc open government licence"),
    ("unicode", "unicode", "unicode org (?:copyright|license|terms of use)"),
)

_COPYLEFT_NAMES = (
    (
        "agpl-3.0",
        "affero",
        f"(?:gnu )?affero general public {_LICENSE} {_VERSION}3(?: 0)?",
    ),
    ("agpl-3.0", "agpl agplv3 agpl3", f"agpl{_JOINED_VERSION}3(?: 0)?"),
    ("agpl", "affero", f"(?:gnu )?affero (?:general public {_LICENSE}|gpl)"),
    (
        "lgpl-3.0",
        "lesser",
        f"(?:gnu )?lesser general public {_LICENSE} {_VERSION}3(?: 0)?",
    ),
    ("lgpl-2.1", "lesser", f"(?:gnu )?lesser general public {_LICENSE} {_VERSION}2 1"),
    (
        "lgpl-2.0",
        "library",
        f"(?:gnu )?library general public {_LICENSE}(?: {_VERSION}2(?: 0)?)?",
    ),
    ("lgpl-3.0", "lgpl lgplv3 lgpl3", f"lgpl{_JOINED_VERSION}3(?: 0)?"),
    ("lgpl-2.1", "lgpl lgplv2 lgpl2", f"lgpl{_JOINED_VERSION}2 1"),
    ("lgpl", "lesser", f"(?:gnu )?lesser (?:general public {_LICENSE}|gpl)"),
    (
        "gpl-3.0",
        "general",
        f"(?:gnu )?general public {_LICENSE} (?:gpl )?{_VERSION}3(?: 0)?",
    ),
    (
        "gpl-2.0",
        "general",
        f"(?:gnu )?general public {_LICENSE} (?:gpl )?{_VERSION}2(?: 0)?",
    ),
    (
        "gpl-1.0",
        "general",
        f"(?:gnu )?general public {_LICENSE} (?:version |v ?)1(?: 0)?",
    ),
    ("gpl-3.0", "gpl gplv3 gpl3", f"(?:gnu )?gpl{_JOINED_VERSION}3(?: 0)?"),
    ("gpl-2.0", "gpl gplv2 gpl2", f"(?:gnu )?gpl{_JOINED_VERSION}2(?: 0)?"),
    ("gpl", "gnu", f"gnu (?:(?:general )?public {_LICENSE}|gpl)"),
    ("gpl", "publique", "licence publique générale(?: gnu)?"),
    ("gpl", "licencia", "licencia pública general(?: de)? gnu"),
    ("gfdl", "documentation", f"gnu free documentation {_LICENSE}"),
    ("mpl-2.0", "mozilla mpl", f"(?:mozilla public {_LICENSE}|mpl) {_VERSION}2 0"),
    ("mpl-1.1", "mozilla mpl", f"(?:mozilla public {_LICENSE}|mpl) {_VERSION}1 1"),
    ("mpl", "mozilla", f"mozilla public {_LICENSE}"),
    ("npl", "netscape", f"netscape public {_LICENSE}"),
    ("epl-2.0", "eclipse epl", f"(?:eclipse public {_LICENSE}|epl) {_VERSION}2 0"),
    ("epl-1.0", "eclipse epl", f"(?:eclipse public {_LICENSE}|epl) {_VERSION}1 0"),
    ("epl", "eclipse", f"eclipse public {_LICENSE}"),
    ("cpl", "common", f"common public {_LICENSE}"),
    ("cpal", "attribution", f"common public attribution {_LICENSE}"),
    ("cddl", "distribution", f"common development and distribution {_LICENSE}"),
    ("cddl", "cddl", f"cddl {_VERSION}1 [01]"),
    ("eupl", "european", f"european union public {_LICENSE}"),
    ("eupl", "eupl", f"eupl {_VERSION}1 [012]"),
    (
        "cecill",
        "cecill",
        f"cecill (?:[bc]|{_VERSION}[12]|(?:free software )?{_LICENSE})",
    ),
    ("osl", "software osl", f"open software {_LICENSE}|osl {_VERSION}[123] [01]"),
    ("ms-rl", "reciprocal", f"microsoft reciprocal {_LICENSE}"),
    ("rpl", "reciprocal", f"reciprocal public {_LICENSE}"),
    ("apsl", "apple", f"apple public source {_LICENSE}"),
    ("ipl", "ibm", f"ibm public {_LICENSE}"),
    ("spl", "sun", f"sun public {_LICENSE}"),
    ("sissl", "standards", f"sun industry standards source {_LICENSE}"),
    ("qpl", "q", f"q public {_LICENSE}"),
    ("lppl", "latex", f"latex project public {_LICENSE}"),
    ("sleepycat", "sleepycat", f"sleepycat (?:public )?{_LICENSE}"),
    ("erlpl", "erlang", f"erlang public {_LICENSE}"),
    ("nasa", "nasa", "nasa open source agreement"),
    ("cern-ohl", "cern", f"cern (?:ohl|open hardware {_LICENSE})"),
    ("cal", "autonomy", f"cryptographic autonomy {_LICENSE}"),
)

_PERMISSIVE_NAMES = (
    ("mit-0", "mit", f"mit no attribution(?: {_LICENSE})?|mit 0 {_LICENSE}"),
    ("mit", "mit", f"mit (?:style |x11 |expat )?{_LICENSE}d?"),
    (
        "mit",
        "mit",
        f"(?:{_LICENSE}d|released|distributed) under (?:the )?mit(?: {_LICENSE})?",
    ),
    ("mit", "expat", f"expat {_LICENSE}"),
    ("x11", "x11", f"x11 {_LICENSE}"),
    ("isc", "isc", f"isc {_LICENSE}d?"),
    (
        "apache-2.0",
        "apache",
        f"apache (?:software |public )?{_LICENSE} {_VERSION}2(?: 0)?",
    ),
    ("apache-2.0", "apache apache2", f"apache(?: v?)?2(?: 0)? {_LICENSE}d?"),
    ("apache-1.1", "apache", f"apache (?:software )?{_LICENSE} {_VERSION}1 1"),
    ("apache", "apache", f"apache (?:software |public )?{_LICENSE}"),
    ("0bsd", "bsd 0bsd", "bsd zero clause|zero clause bsd|0bsd"),
    (
        "bsd-2-clause",
        "bsd",
        f"(?:bsd (?:2|two) clause|(?:2|two) clause bsd)(?: {_LICENSE})?",
    ),
    ("bsd-2-clause", "bsd freebsd", f"(?:simplified bsd|freebsd) {_LICENSE}"),
    (
        "bsd-3-clause",
        "bsd",
        f"(?:bsd (?:3|three) clause|(?:3|three) clause bsd)(?: {_LICENSE})?",
    ),
    ("bsd-3-clause", "bsd", f"(?:new|modified|revised) bsd {_LICENSE}"),
    ("bsd-3-clause-clear", "bsd", f"clear bsd {_LICENSE}"),
    ("bsd-4-clause", "bsd", f"bsd (?:4|four) clause|original bsd {_LICENSE}"),
    ("bsd", "bsd", f"bsd (?:style |like )?{_LICENSE}d?"),
    ("edl", "eclipse", f"eclipse distribution {_LICENSE}"),
    ("bsl-1.0", "boost", f"boost software {_LICENSE}"),
    ("zlib", "zlib", f"zlib (?:libpng )?{_LICENSE}"),
    ("libpng", "libpng png", f"(?:libpng|png reference library) {_LICENSE}"),
    ("psf", "python psf", f"(?:python software foundation|psf) {_LICENSE}"),
    ("php", "php", f"php {_LICENSE} {_VERSION}3"),
    ("ruby", "ruby", f"ruby (?:s )?{_LICENSE}"),
    ("artistic-2.0", "artistic", f"artistic {_LICENSE} {_VERSION}2(?: 0)?"),
    ("artistic", "artistic", f"(?:perl|clarified|under the) artistic {_LICENSE}"),
    ("artistic", "perl", "under the same terms as perl(?: 5)? itself"),
    ("afl", "academic", f"academic free {_LICENSE}"),
    ("ecl", "educational", f"educational community {_LICENSE}"),
    ("ms-pl", "microsoft", f"microsoft (?:public|permissive) {_LICENSE}"),
    ("ncsa", "ncsa", f"ncsa (?:open source )?{_LICENSE}"),
    ("postgresql", "postgresql", f"postgresql {_LICENSE}"),
    ("openssl", "openssl ssleay", f"(?:openssl|ssleay) {_LICENSE}"),
    ("oldap", "openldap", f"openldap public {_LICENSE}"),
    ("upl", "permissive", f"universal permissive {_LICENSE}"),
    ("mulan", "mulan", f"mulan (?:psl|permissive software {_LICENSE})"),
    ("blueoak", "oak", f"blue oak model {_LICENSE}"),
    ("zpl", "zope", f"zope public {_LICENSE}"),
    (
        "w3c",
        "w3c",
        f"w3c (?:software (?:and document )?|document )(?:notice and )?{_LICENSE}",
    ),
    ("unicode", "unicode", f"unicode (?:inc )?{_LICENSE}"),
    ("ftl", "freetype", f"freetype (?:project )?{_LICENSE}"),
    ("efl", "eiffel", f"eiffel forum {_LICENSE}"),
    ("vim", "vim", f"vim {_LICENSE}"),
    ("unlicense", "unlicense", "the unlicense"),
    ("wtfpl", "wtfpl", f"wtfpl(?: {_LICENSE})?"),
    ("beerware", "beer beerware", f"beer ?ware {_LICENSE}"),
)

_CONTENT_NAMES = (
    ("cc-by-nc-nd", "cc", "cc by (?:nc nd|nd nc)"),
    ("cc-by-nc-sa", "cc", "cc by (?:nc sa|sa nc)"),
    ("cc-by-nc", "cc", "cc by nc"),
    ("cc-by-nd", "cc", "cc by nd"),
    ("cc-by-sa", "cc", "cc by sa"),
    ("cc-by", "cc", "cc by [1-4] [05]"),
    ("cc-by-nc-nd", "commons", f"{_CC} {_NC} {_ND}"),
    ("cc-by-nc-sa", "commons", f"{_CC} {_NC} {_SA}"),
    ("cc-by-nc", "commons", f"{_CC} {_NC}"),
    ("cc-by-nd", "commons", f"{_CC} {_ND}"),
    ("cc-by-sa", "commons", f"{_CC} {_SA}"),
    ("cc-by", "commons", _CC),
    (
        "cc-by-nc",
        "namensnennung",
        "(?:creative commons )?namensnennung nicht ?kommerziell",
    ),
    (
        "cc-by-nd",
        "namensnennung",
        "(?:creative commons )?namensnennung keine bearbeitung(?:en)?",
    ),
    (
        "cc-by-sa",
        "namensnennung",
        "(?:creative commons )?namensnennung weitergabe unter gleichen",
    ),
    (
        "cc-by-nc",
        "commerciale",
        "(?:creative commons )?attribution pas d.utilisation commerciale",
    ),
    (
        "cc-by-nd",
        "modification",
        "(?:creative commons )?attribution pas de modification",
    ),
    (
        "cc-by-sa",
        "partage",
        "(?:creative commons )?attribution partage dans les mêmes conditions",
    ),
    ("cc-by-nc", "atribución", "(?:creative commons )?atribución no ?comercial"),
    ("cc-by-nd", "atribución", "(?:creative commons )?atribución sin ?derivadas"),
    ("cc-by-sa", "atribución", "(?:creative commons )?atribución compartir ?igual"),
    (
        "cc-by",
        "commons",
        "creative commons (?:namensnennung|atribución|reconocimiento|paternité)",
    ),
    ("cc0-1.0", "cc0 zero", "cc0(?: 1 0)?(?: universal)?|(?:cc|creative commons) zero"),
    (
        "public-domain",
        "domain",
        "(?:released|placed|dedicated) (?:in|into|to) the public domain",
    ),
    ("public-domain", "domain", "this (?:[^ ]+ ){1,3}is in the public domain"),
    ("public-domain", "domain", "public domain mark"),
    ("pddl", "dedication", f"public domain dedication and {_LICENSE}"),
    ("odbl", "database odbl", f"open database {_LICENSE}|odbl"),
    ("odc-by", "commons odc", f"open data commons attribution {_LICENSE}|odc by"),
    (
        "cdla",
        "community cdla",
        f"community data {_LICENSE} agreement|cdla (?:permissive|sharing)",
    ),
    ("ogl", "government", f"open government {_LICENSE}"),
    ("etalab", "ouverte", "licence ouverte"),
    ("dl-de", "datenlizenz", "datenlizenz deutschland"),
    ("ofl", "font", f"(?:sil )?open font {_LICENSE}"),
    ("free-art", "art", f"free art {_LICENSE}|licence art libre"),
    ("opl", "publication", f"open publication {_LICENSE}"),
    ("open-game", "game gaming", f"open gam(?:e|ing) {_LICENSE}"),
)

_RESTRICTIVE_NAMES = (
    ("sspl", "server sspl", f"server side public {_LICENSE}|sspl {_VERSION}1"),
    ("busl", "business busl", f"business source {_LICENSE}|busl 1 1"),
    ("elastic", "elastic", f"elastic {_LICENSE}"),
    ("fsl", "functional", f"functional source {_LICENSE}"),
    (
        "commons-clause",
        "commons",
        f"commons clause (?:{_LICENSE} )?(?:condition|restriction)",
    ),
    (
        "polyform",
        "polyform",
        "polyform (?:noncommercial|shield|strict|perimeter|small business)",
    ),
    ("hippocratic", "hippocratic", f"hippocratic {_LICENSE}"),
    ("rail", "openrail responsible", f"openrail(?: m)?|responsible ai {_LICENSE}"),
    ("proprietary", "agreement", f"end user {_LICENSE} agreement"),
    (
        "proprietary",
        "proprietary",
        "proprietary and confidential|confidential and proprietary",
    ),
    ("non-commercial", "commercial noncommercial", f"for {_NC} (?:use|purposes) only"),
    (
        "non-commercial",
        "commercial",
        "not for commercial use|commercial use is prohibited",
    ),
    (
        "no-mining",
        "mining",
        "text and data mining (?:[^ ]+ ){0,6}(?:prohibited|not permitted)",
    ),
    (
        "no-mining",
        "mining",
        "reserved including (?:those |rights )?for text and data mining",
    ),
    ("reserved", "vorbehalten", "alle rechte (?:sind )?vorbehalten"),
    ("reserved", "urheberrechtlich", "urheberrechtlich geschützt"),
    ("reserved", "droits", "tous (?:les )?droits r[ée]serv[ée]s"),
    (
        "reserved",
        "derechos",
        "todos los derechos reservados|reservados todos los derechos",
    ),
    ("reserved", "direitos", "todos os direitos reservados"),
    ("reserved", "diritti", "tutti i diritti (?:sono )?riservati"),
    ("reserved", "voorbehouden", "alle rechten voorbehouden"),
    ("reserved", "wszelkie", "wszelkie prawa zastrzeżone"),
)

# Phrases that suggest license terms without identifying a specific license.
_HINTS = (
    ("copyright", "copyright", "copyright (?:c |© ?)?(?:19|20)[0-9]{2}"),
    ("copyright", "©", "© (?:19|20)[0-9]{2}"),
    ("cc", "commons", f"creative commons {_LICENSE}"),
    ("cc", "reserved", "some rights reserved"),
    ("gpl", "gpl", "gpl"),
    ("lgpl", "lgpl", "lgpl"),
    ("agpl", "agpl", "agpl"),
    ("gfdl", "gfdl", "gfdl"),
    ("proprietary", "eula", "eula"),
    (
        "reserved",
        "permission",
        "without (?:the )?(?:prior |express ){1,2}written permission",
    ),
    ("reserved", "reprinted", "reprinted (?:with|by) permission"),
)


def _build_signatures(
    entries: tuple, evidence: Evidence, base: bool = False
) -> list[Signature]:
    return [
        Signature(label, tuple(keywords.split()), pattern, evidence, base)
        for label, keywords, pattern in entries
    ]


_NAMES = _COPYLEFT_NAMES + _PERMISSIVE_NAMES + _CONTENT_NAMES + _RESTRICTIVE_NAMES
SIGNATURES = (
    *_build_signatures(_LICENSE_TEXTS, Evidence.WORDING),
    *_build_signatures(_TAGS, Evidence.TAG),
    *_build_signatures(_NAMES, Evidence.NAME),
    *_build_signatures(_BASE_PHRASES, Evidence.NAME, base=True),
    *_build_signatures(_HINTS, Evidence.HINT),
)
