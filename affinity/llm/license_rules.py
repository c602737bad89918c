"""Signature rules for license detection, grouped by descending priority.

A rule pairs a label with a regular expression over the text's lowercased words, joined by single
spaces. Punctuation is stripped, so "GPL-3.0" becomes ``gpl 3 0``. Patterns match whole words and
support this shorthand:

- The uppercase word is the keyword. Every match contains it, so texts without it skip the rule.
- ``license`` also matches ``licence``.
- ``<2>`` matches version 2 or 2.0, with or without "version" or "v"; ``<2 1>`` matches version 2.1.
- ``...`` matches up to four words.
"""

import re
from typing import NamedTuple

DISCLAIMED = "-"

# Exact phrases that are always reported, regardless of overlapping matches.
BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Phrases that mention a license without applying it. These only suppress overlapping matches.
_DISCLAIMERS = r"""
-  (?:not|never|no longer) (?:licensed|released|available) under (?:the )?(?:gnu )?GPL
-  (?:not|never|no longer) (?:licensed|released|available) under (?:the |a )?GNU ... license
-  (?:not|never|no longer) (?:licensed|released|available) under (?:the |an )?MIT
-  (?:not|never|no longer) (?:licensed|released|available) under (?:the |an )?APACHE
-  (?:not|never|no longer) (?:licensed|released|available) under (?:the |a )?BSD
-  (?:not|never|no longer) (?:licensed|released|available) under (?:the |a )?CC by
-  (?:not|never|no longer) (?:licensed|released|available) under (?:the |a )?creative COMMONS
-  (?:not|never|no longer|not yet) in the public DOMAIN
-  (?:in)?compatible with (?:the )?(?:gnu )?GPL
-  (?:in)?compatible with the GNU ... license
-  (?:in)?compatible with (?:the )?APACHE license
-  (?:in)?compatible with (?:the )?MIT license
-  GPL (?:in)?compatible
-  CC by (?:e ?mail|mail|fax|post|mistake|default)
"""

# Machine-readable tags and license URLs.
_IDENTIFIERS = r"""
agpl-3.0         SPDX license identifier agpl 3 0(?: only| or later)?
lgpl-3.0         SPDX license identifier lgpl 3 0(?: only| or later)?
lgpl-2.1         SPDX license identifier lgpl 2 1(?: only| or later)?
gpl-3.0          SPDX license identifier gpl 3 0(?: only| or later)?
gpl-2.0          SPDX license identifier gpl 2 0(?: only| or later)?
apache-2.0       SPDX license identifier apache 2 0
mit-0            SPDX license identifier mit 0
mit              SPDX license identifier mit
bsd-3-clause     SPDX license identifier bsd 3 clause
bsd-2-clause     SPDX license identifier bsd 2 clause
0bsd             SPDX license identifier 0bsd
isc              SPDX license identifier isc
mpl-2.0          SPDX license identifier mpl 2 0
epl-2.0          SPDX license identifier epl 2 0
bsl-1.0          SPDX license identifier bsl 1 0
busl-1.1         SPDX license identifier busl 1 1
zlib             SPDX license identifier zlib
unlicense        SPDX license identifier unlicense
cc0              SPDX license identifier cc0(?: 1 0)?
cc-by-nc-nd      CREATIVECOMMONS org licenses by nc nd
cc-by-nc-sa      CREATIVECOMMONS org licenses by nc sa
cc-by-nc         CREATIVECOMMONS org licenses by nc
cc-by-nd         CREATIVECOMMONS org licenses by nd
cc-by-sa         CREATIVECOMMONS org licenses by sa
cc-by            CREATIVECOMMONS org licenses by
cc0              CREATIVECOMMONS org publicdomain zero
public-domain    CREATIVECOMMONS org (?:publicdomain mark|licenses publicdomain)
agpl             GNU org licenses agpl
lgpl             GNU org (?:licenses|copyleft) (?:old licenses )?(?:lgpl|lesser)
gpl-3.0          GNU org licenses gpl 3 0
gpl-2.0          GNU org licenses (?:old licenses )?gpl 2 0
gpl              GNU org (?:licenses|copyleft) gpl
gfdl             GNU org (?:licenses|copyleft) fdl
apache-2.0       APACHE org licenses license 2 0
mit              OPENSOURCE org licenses? mit
bsd-3-clause     OPENSOURCE org licenses? bsd 3 clause
bsd-2-clause     OPENSOURCE org licenses? bsd 2 clause
isc              OPENSOURCE org licenses? isc
mpl-2.0          MOZILLA org (?:en us )?mpl 2 0
epl-2.0          ECLIPSE org legal epl (?:2 0|v20)
epl-1.0          ECLIPSE org legal epl v10
bsl-1.0          BOOST org license 1 0
unlicense        UNLICENSE org
wtfpl            WTFPL net
odbl             OPENDATACOMMONS org licenses odbl
odc-by           OPENDATACOMMONS org licenses by
pddl             OPENDATACOMMONS org licenses pddl
ogl-uk           NATIONALARCHIVES gov uk doc open government license
ofl              scripts SIL org ofl
"""

# Excerpts from license texts and their standard notices.
_WORDING = r"""
mit              permission is HEREBY granted free of charge to any person obtaining a copy
mit              shall be included in all copies or substantial PORTIONS of the software
isc              this software for any purpose with or without fee is HEREBY granted provided
0bsd             for any purpose with or without fee is HEREBY granted the software is provided
hpnd             its documentation for any purpose (?:and )?without fee is HEREBY granted
postgresql       without fee and without a written agreement is HEREBY granted
bsd              REDISTRIBUTION and use in source and binary forms with or without modification
bsd-3-clause     may (?:not )?be used to ENDORSE or promote products derived from this software
bsd-4-clause     all advertising materials MENTIONING features or use of this software
apache-2.0       you may not use this file except in COMPLIANCE with the license
apache-2.0       licensed to the APACHE software foundation asf under one or more contributor
apache-2.0       terms and conditions for use REPRODUCTION and distribution
apache-1.1       this product includes software developed by the APACHE software foundation
gpl-3.0          is a free COPYLEFT license for software and other kinds of works the licenses
agpl-3.0         ensure COOPERATION with the community in the case of network server software
lgpl-3.0         lesser general public license INCORPORATES the terms and conditions of version 3
gfdl             with no INVARIANT sections (?:with )?no front cover texts
mpl-2.0          if a copy of the MPL was not distributed with this file
mpl-1.1          the contents of this file are subject to the MOZILLA public license
epl              accompanying materials are made available under the terms of the ECLIPSE public
zlib             the origin of this software must not be MISREPRESENTED
bsl-1.0          is HEREBY granted free of charge to any person or organization obtaining
unlicense        this is free and UNENCUMBERED software released into the public domain
json             the software shall be used for good not EVIL
beerware         you can buy me a BEER in return
openssl          this product includes software developed by the OPENSSL project
artistic         under the same terms as (?:the )?PERL ... itself
cc0              has WAIVED all copyright and related or neighbou?ring rights
ofl              neither the FONT software nor any of its individual components
fsfap            are permitted in any medium without ROYALTY provided the copyright notice
public-domain    the author DISCLAIMS copyright to this source code
cc-by            permits UNRESTRICTED use distribution and reproduction in any medium provided
proprietary      no part of this (?:book|publication|document|work|website) may be REPRODUCED
proprietary      unauthori[sz]ed (?:copying|reproduction|distribution) ... ... strictly PROHIBITED
proprietary      may not be published broadcast REWRITTEN or redistributed
no-ai-training   may not be used (?:for|to) (?:the )?train(?:ing)? (?:of )?(?:generative )?AI
no-ai-training   (?:rights for|including those for) text and data MINING
"""

# License names. A longer name suppresses a shorter one that it contains.
_NAMES = r"""
agpl-3.0         (?:gnu )?AFFERO (?:general public license|gpl) <3>
agpl             (?:gnu )?AFFERO (?:general public license|gpl)
agpl-3.0         (?:gnu )?AGPL <3>
agpl-3.0         AGPLV3
lgpl-3.0         (?:gnu )?LESSER (?:general public license|gpl) <3>
lgpl-2.1         (?:gnu )?LESSER (?:general public license|gpl) <2 1>
lgpl-3.0         GNU lesser general public license as published by ... (?:either )?<3>
lgpl-2.1         GNU lesser general public license as published by ... (?:either )?<2 1>
lgpl             (?:gnu )?LESSER (?:general public license|gpl)
lgpl-2.0         GNU library general public license
lgpl-3.0         (?:gnu )?LGPL <3>
lgpl-2.1         (?:gnu )?LGPL <2 1>
lgpl-3.0         LGPLV3
lgpl-2.1         LGPLV2 1
gpl-3.0          GNU general public license (?:gpl )?<3>
gpl-2.0          GNU general public license (?:gpl )?<2>
gpl-1.0          GNU general public license <1>
gpl-3.0          GNU general public license as published by ... (?:either )?<3>
gpl-2.0          GNU general public license as published by ... (?:either )?<2>
gpl-3.0          version 3 of the GNU general public license
gpl-2.0          version 2 of the GNU general public license
gpl              GNU (?:general )?public license
gpl-3.0          (?:gnu )?GPL <3>
gpl-2.0          (?:gnu )?GPL <2>
gpl-3.0          (?:gnu )?GPLV3
gpl-2.0          (?:gnu )?GPLV2
gpl              GNU gpl
gpl              licence publique générale GNU
gpl              licencia pública general (?:de )?GNU
gfdl-1.3         GNU free documentation license <1 3>
gfdl-1.2         GNU free documentation license <1 2>
gfdl             GNU (?:free documentation license|fdl|lizenz für freie dokumentation)
apache-2.0       APACHE (?:software )?license <2>
apache-1.1       APACHE (?:software )?license <1 1>
apache-2.0       APACHE <2> (?:licensed?|lizenz)
apache-2.0       (?:license|licencia|licensed under|licensed under the) APACHE <2>
apache           APACHE (?:software )?(?:licensed?|lizenz)
mit-0            MIT no attribution(?: license)?
mit              MIT (?:style |x11 |expat )?(?:licensed?|lizenz)
mit              (?:licensed|released|distributed|available) under (?:the )?MIT
mit              (?:sous|bajo)(?: la)? (?:licence|licencia) MIT
mit              EXPAT license
x11              X11 license
bsd-4-clause     (?:4|four) clause BSD(?: license)?
bsd-3-clause     (?:3|three) clause BSD(?: license)?
bsd-2-clause     (?:2|two) clause BSD(?: license)?
bsd-4-clause     BSD (?:4|four) clause
bsd-3-clause     BSD (?:3|three) clause
bsd-2-clause     BSD (?:2|two) clause
bsd-4-clause     original BSD license
bsd-3-clause     (?:new|modified|revised) BSD license
bsd-2-clause     simplified BSD license
bsd-2-clause     FREEBSD license
0bsd             BSD zero clause
bsd              BSD (?:style |like )?licensed?
isc              ISC licensed?
mpl-2.0          MOZILLA public license <2>
mpl-1.1          MOZILLA public license <1 1>
mpl              MOZILLA public license
mpl-2.0          MPL <2>
epl-2.0          ECLIPSE public license <2>
epl-1.0          ECLIPSE public license <1>
epl              ECLIPSE public license
bsd-3-clause     ECLIPSE distribution license
cddl             common development and DISTRIBUTION license
eupl             EUROPEAN union public license
eupl             EUPL <1 [012]>
cecill           CECILL (?:[bc] )?(?:free software )?license
artistic-2.0     ARTISTIC license <2>
artistic         ARTISTIC license <1>
artistic         (?:perl|clarified|under the) ARTISTIC license
bsl-1.0          BOOST software license
zlib             ZLIB (?:libpng )?license
python-2.0       PYTHON software foundation license
php              PHP license
ruby             RUBY license
postgresql       POSTGRESQL license
openssl          OPENSSL license
ncsa             NCSA open source license
afl              ACADEMIC free license
osl              open SOFTWARE license <[123]>
ecl              EDUCATIONAL community license
upl              universal PERMISSIVE license
ms-pl            MICROSOFT public license
ms-rl            microsoft RECIPROCAL license
lppl             LATEX project public license
ofl              (?:sil )?open FONT license
zpl              ZOPE public license
apsl             APPLE public source license
ipl              IBM public license
qpl              Q public license
nasa             NASA open source agreement
mulanpsl         MULAN (?:permissive software license|psl)
blueoak          blue OAK model license
sleepycat        SLEEPYCAT license
unicode          UNICODE (?:inc )?license
beerware         BEER ware license
unlicense        the UNLICENSE
sspl             SERVER side public license
busl-1.1         BUSINESS source license
elastic          ELASTIC license
commons-clause   COMMONS clause
polyform         POLYFORM (?:noncommercial|shield|strict|perimeter|small business|free trial)
hippocratic      HIPPOCRATIC license
openrail         CREATIVEML open ?rail
openrail         responsible AI license
cc-by-nc-nd      CC by nc nd
cc-by-nc-sa      CC by nc sa
cc-by-nc         CC by nc
cc-by-nd         CC by nd
cc-by-sa         CC by sa
cc-by            CC by
cc-by-nc-nd      (?:creative commons )?ATTRIBUTION non ?commercial no ?deriv(?:s|atives?)
cc-by-nc-sa      (?:creative commons )?ATTRIBUTION non ?commercial share ?alike
cc-by-nc         (?:creative commons )?ATTRIBUTION non ?commercial
cc-by-nd         (?:creative commons )?ATTRIBUTION no ?deriv(?:s|atives?)
cc-by-sa         (?:creative commons )?ATTRIBUTION share ?alike
cc-by            creative COMMONS (?:attribution|namensnennung|atribución|reconocimiento)
cc-by-nc         (?:creative commons )?ATTRIBUTION pas d[’]? ?utilisation commerciale
cc-by-sa         (?:creative commons )?ATTRIBUTION partage dans les mêmes conditions
cc-by-nc         (?:creative commons )?NAMENSNENNUNG nicht ?kommerziell
cc-by-nd         (?:creative commons )?NAMENSNENNUNG keine ?bearbeitung(?:en)?
cc-by-sa         (?:creative commons )?NAMENSNENNUNG weitergabe unter gleichen bedingungen
cc-by-nc         creative COMMONS (?:atribución|reconocimiento) no ?comercial
cc-by-sa         creative COMMONS (?:atribución|reconocimiento) compartir ?igual
cc0              CC0 (?:1 0|license|public domain|universal)
cc0              creative COMMONS (?:zero|cc0|public domain dedication)
odbl             open DATABASE license
odc-by           open data COMMONS attribution license
pddl             public domain DEDICATION and license
cdla             community data license AGREEMENT
ogl-canada       open GOVERNMENT license canada
ogl-uk           open GOVERNMENT license
etalab           licence OUVERTE
dl-de            DATENLIZENZ deutschland
free-art         free ART license
opl              open PUBLICATION license
public-domain    (?:released|placed|dedicated|put) (?:in|into|to) the public DOMAIN
public-domain    this (?:work|file|text|image|software|code) is in the public DOMAIN
proprietary      all rights RESERVED
proprietary      alle rechte VORBEHALTEN
proprietary      tous DROITS réservés
proprietary      todos los derechos RESERVADOS
proprietary      todos os direitos RESERVADOS
proprietary      tutti i diritti RISERVATI
proprietary      alle rechten VOORBEHOUDEN
proprietary      PROPRIETARY and confidential
proprietary      end user license AGREEMENT
"""

# Bare abbreviations and generic phrases that do not identify a specific license.
_HINTS = r"""
agpl             AGPL
lgpl             LGPL
gpl              GPL
gfdl             GFDL
cddl             CDDL
eupl             EUPL
sspl             SSPL
odbl             ODBL
wtfpl            WTFPL
cc0              CC0
creative-commons creative COMMONS
creative-commons some rights RESERVED
public-domain    public DOMAIN
public-domain    GEMEINFREI
public-domain    DOMAINE public
public-domain    DOMINIO público
copyleft         COPYLEFT
non-commercial   for (?:personal )?(?:and )?non COMMERCIAL (?:use|purposes) only
non-commercial   not for COMMERCIAL use
research-only    for (?:academic )?research PURPOSES only
other            (?:licensed|released|distributed) UNDER (?:the|an?) ... license
"""


class LicenseRule(NamedTuple):
    """A detection rule. Higher ``priority`` wins on overlap; ``confidence`` ranges from 0 to 1."""

    label: str
    keyword: str
    pattern: str
    priority: int
    confidence: float


def parse_rules(rules_text: str, priority: int, confidence: float) -> list[LicenseRule]:
    """Parse one rule per line: a label followed by a pattern in this module's shorthand."""
    rules = []
    for line in rules_text.strip().splitlines():
        label, shorthand = line.split(maxsplit=1)
        (keyword,) = re.findall(r"[A-Z][A-Z0-9]*", shorthand)
        pattern = re.sub(r"\blicense", "licen[cs]e", shorthand.lower())
        pattern = re.sub(r"<([^> ]+)>", r"<\1(?: 0)?>", pattern)
        pattern = re.sub(r"<([^>]+)>", r"(?:version |v ?)?\1", pattern)
        pattern = pattern.replace(" ...", r"(?: [^\x20@]+){0,4}?")
        rules.append(LicenseRule(label, keyword.lower(), pattern, priority, confidence))
    return rules


RULES = (
    *parse_rules(_DISCLAIMERS, priority=5, confidence=0.0),
    *parse_rules(_IDENTIFIERS, priority=4, confidence=1.0),
    *parse_rules(_WORDING, priority=3, confidence=0.95),
    *parse_rules(_NAMES, priority=2, confidence=0.85),
    *parse_rules(_HINTS, priority=1, confidence=0.4),
)
