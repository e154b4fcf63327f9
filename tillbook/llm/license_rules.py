"""License detection rules based on SPDX identifiers, URLs, names and distinctive license text.

Each line of a rule table has a label, slash-separated keywords and a pattern. Patterns are matched against
whole lowercase words joined by single spaces, so "Apache-2.0" is normalized to "apache 2 0". Every match
must contain one of the keywords. The ``<v>`` macro matches an optional "version" or "v", and ``<gap>``
matches up to twelve words. The label "-" marks a rule that identifies no license.
"""

from typing import NamedTuple

PATTERN_MACROS = {"<v>": "(?:version |v ?)?", "<gap>": "(?:[^ ]+ ){0,12}?"}


class LicenseRule(NamedTuple):
    label: str | None
    keywords: tuple[str, ...]
    pattern: str
    evidence: str
    priority: int
    confidence: float


def parse_rules(
    table: str, evidence: str, priority: int, confidence: float
) -> tuple[LicenseRule, ...]:
    rules = []
    for line in table.strip().splitlines():
        label, keywords, pattern = line.split(maxsplit=2)
        for macro, expansion in PATTERN_MACROS.items():
            pattern = pattern.replace(macro, expansion)
        license_label = None if label == "-" else label
        rules.append(
            LicenseRule(
                license_label,
                tuple(keywords.split("/")),
                pattern,
                evidence,
                priority,
                confidence,
            )
        )
    return tuple(rules)


# A denial also matches the first word of the following license name, so the two overlap and the denial takes priority.
DENIAL_PATTERNS = """
-  licensed/licenced    (?:not|never|no longer) licen[cs]ed under (?:the |an? )?(?:gnu )?[^ ]+
-  released/distributed (?:not|never|no longer) (?:released|distributed) under (?:the |an? )?(?:gnu )?[^ ]+
-  covered              not covered by (?:the |an? )?(?:gnu )?[^ ]+
-  incompatible         incompatible with (?:the |an? )?(?:gnu )?[^ ]+
"""

SPDX_PATTERNS = """
mit           spdx  spdx license identifier mit(?: 0)?
apache-2.0    spdx  spdx license identifier apache 2 0
gpl-2.0       spdx  spdx license identifier gpl 2 0(?: only| or later)?
gpl-3.0       spdx  spdx license identifier gpl 3 0(?: only| or later)?
lgpl-2.1      spdx  spdx license identifier lgpl 2 1(?: only| or later)?
lgpl-3.0      spdx  spdx license identifier lgpl 3 0(?: only| or later)?
agpl-3.0      spdx  spdx license identifier agpl 3 0(?: only| or later)?
bsd-2-clause  spdx  spdx license identifier bsd 2 clause(?: patent)?
bsd-3-clause  spdx  spdx license identifier bsd 3 clause(?: clear)?
0bsd          spdx  spdx license identifier 0bsd
mpl-2.0       spdx  spdx license identifier mpl 2 0
epl-1.0       spdx  spdx license identifier epl 1 0
epl-2.0       spdx  spdx license identifier epl 2 0
isc           spdx  spdx license identifier isc
zlib          spdx  spdx license identifier zlib
boost         spdx  spdx license identifier bsl 1 0
unlicense     spdx  spdx license identifier unlicense
cc0           spdx  spdx license identifier cc0 1 0
"""

URL_PATTERNS = """
apache-2.0    apache           apache org licenses license 2 0
gpl-2.0       gnu              gnu org licenses (?:old licenses )?gpl 2 0
gpl-3.0       gnu              gnu org licenses gpl 3 0
gpl           gnu              gnu org (?:licenses|copyleft) gpl
lgpl          gnu              gnu org (?:licenses|copyleft) (?:old licenses )?(?:lgpl|lesser)
agpl-3.0      gnu              gnu org licenses agpl
gfdl          gnu              gnu org (?:licenses|copyleft) fdl
mit           opensource       opensource org licenses? mit
bsd-2-clause  opensource       opensource org licenses? bsd 2 clause
bsd-3-clause  opensource       opensource org licenses? bsd 3 clause
isc           opensource       opensource org licenses? isc
mpl-2.0       mozilla          mozilla org (?:en us )?mpl 2 0
epl-1.0       eclipse          eclipse org legal epl v10
epl-2.0       eclipse          eclipse org legal epl (?:2 0|v20)
boost         boost            boost org license 1 0
unlicense     unlicense        unlicense org
wtfpl         wtfpl            wtfpl net
ofl           sil              scripts sil org ofl
lppl          latex            latex project org lppl
cc-by         creativecommons  creativecommons org licenses by
cc-by-sa      creativecommons  creativecommons org licenses by sa
cc-by-nd      creativecommons  creativecommons org licenses by nd
cc-by-nc      creativecommons  creativecommons org licenses by nc
cc-by-nc-sa   creativecommons  creativecommons org licenses by nc sa
cc-by-nc-nd   creativecommons  creativecommons org licenses by nc nd
cc0           creativecommons  creativecommons org publicdomain zero
public-domain creativecommons  creativecommons org publicdomain mark
odbl          opendatacommons  opendatacommons org licenses odbl
odc-by        opendatacommons  opendatacommons org licenses by
pddl          opendatacommons  opendatacommons org licenses pddl
"""

LICENSE_TEXT_PATTERNS = """
mit           hereby           permission is hereby granted free of charge to any person obtaining a copy of this
mit           substantial      permission notice <gap>shall be included in all copies or substantial portions
boost         hereby           permission is hereby granted free of charge to any person or organization obtaining
ofl           font             free of charge to any person obtaining a copy of the font software
unicode       unicode          free of charge to any person obtaining a copy of the unicode data files
ncsa          restriction      to deal with the software without restriction
isc           hereby           for any purpose with or without fee is hereby granted provided that
0bsd          hereby           for any purpose with or without fee is hereby granted the software is provided
hpnd          hereby           its documentation for any purpose and without fee is hereby granted
postgresql    hereby           for any purpose without fee and without a written agreement is hereby granted
bsd           redistribution   redistribution and use in source and binary forms with or without modification
bsd-3-clause  endorse          neither the name of <gap>nor the names of its contributors may be used to endorse
bsd-4-clause  advertising      all advertising materials mentioning features or use of this software must display
zlib          misrepresented   the origin of this software must not be misrepresented
apache-2.0    asf              licensed to the apache software foundation asf under one or more contributor
apache-2.0    reproduction     terms and conditions for use reproduction and distribution
gpl-2.0       foundation       gnu general public licen[cs]e as published by the free software foundation <gap>version 2
gpl-3.0       foundation       gnu general public licen[cs]e as published by the free software foundation <gap>version 3
lgpl-2.0      library          library general public licen[cs]e as published by <gap>version 2
lgpl-2.1      lesser           lesser general public licen[cs]e as published by <gap>version 2 1
lgpl-3.0      lesser           lesser general public licen[cs]e as published by <gap>version 3
agpl-3.0      affero           affero general public licen[cs]e as published by <gap>version 3
gfdl          invariant        with no invariant sections (?:with )?no front cover texts
mpl-2.0       mpl              if a copy of the mpl was not distributed with this file
cddl          cddl             when distributing covered code include this cddl header
unlicense     unencumbered     free and unencumbered software released into the public domain
cc0           waived           has waived all copyright and related or neighbou?ring rights
beerware      beer             you think this stuff is worth it you can buy me a beer in return
json          evil             the software shall be used for good not evil
artistic      perl             under the same terms as (?:the )?perl (?:5 programming language system )?itself
ruby          ruby             under the same terms as ruby
fsf-permissive royalty         are permitted in any medium without royalty provided the copyright notice
public-domain disclaims        the author disclaims copyright to this source code
proprietary   prohibited       unauthori[sz]ed (?:copying|reproduction|distribution) <gap>is strictly prohibited
proprietary   reproduced       no part of this (?:publication|book|document|work) may be reproduced
"""

NAME_PATTERNS = """
apache-1.1    apache           apache (?:software )?(?:licen[cs]e )?<v>1 1
apache-2.0    apache           apache (?:software )?licen[cs]e <v>2(?: 0)?
apache-2.0    apache           apache <v>2(?: 0)? licen[cs]ed?
gpl-1.0       general          (?:gnu )?general public licen[cs]e <v>1(?: 0)?
gpl-2.0       general          (?:gnu )?general public licen[cs]e (?:gpl )?<v>2(?: 0)?
gpl-3.0       general          (?:gnu )?general public licen[cs]e (?:gpl )?<v>3(?: 0)?
gpl-2.0       general          version 2 of the gnu general public licen[cs]e
gpl-3.0       general          version 3 of the gnu general public licen[cs]e
gpl-2.0       gpl/gplv2/gpl2   gpl <v>2(?: 0)?|gplv?2
gpl-3.0       gpl/gplv3/gpl3   gpl <v>3(?: 0)?|gplv?3
lgpl          lesser/library   (?:gnu )?(?:lesser|library) general public licen[cs]e
lgpl-2.0      library          (?:gnu )?library general public licen[cs]e <v>2(?: 0)?
lgpl-2.1      lesser           (?:gnu )?lesser general public licen[cs]e (?:lgpl )?<v>2(?: 1)?
lgpl-3.0      lesser           (?:gnu )?lesser general public licen[cs]e (?:lgpl )?<v>3(?: 0)?
lgpl-2.1      lgpl/lgplv2      lgpl <v>2 1|lgplv2 1
lgpl-3.0      lgpl/lgplv3      lgpl <v>3(?: 0)?|lgplv3
agpl          affero           (?:gnu )?affero (?:general public licen[cs]e|gpl)
agpl-3.0      affero           (?:gnu )?affero (?:general public licen[cs]e|gpl) (?:agpl )?<v>3(?: 0)?
agpl-3.0      agpl/agplv3      agpl <v>3(?: 0)?|agplv3
gfdl          documentation    gnu free documentation licen[cs]e
mit-0         mit              mit no attribution(?: licen[cs]e)?
mit           expat            expat licen[cs]e
x11           x11              (?:mit )?x11 licen[cs]e
0bsd          bsd              zero clause bsd|bsd zero clause
bsd-2-clause  bsd              bsd (?:2|two) clause|(?:2|two) clause bsd
bsd-2-clause  simplified/freebsd  (?:simplified bsd|freebsd) licen[cs]e
bsd-3-clause  bsd              bsd (?:3|three) clause|(?:3|three) clause bsd
bsd-3-clause  bsd              (?:new|modified|revised) bsd licen[cs]e
bsd-4-clause  bsd              bsd (?:4|four) clause|(?:4|four) clause bsd|original bsd licen[cs]e
isc           isc              isc licen[cs]e
mpl-1.1       mozilla/mpl      (?:mozilla public licen[cs]e|mpl) <v>1 1
mpl-2.0       mozilla/mpl      (?:mozilla public licen[cs]e|mpl) <v>2(?: 0)?
npl           netscape         netscape public licen[cs]e
epl-1.0       eclipse/epl      (?:eclipse public licen[cs]e|epl) <v>1 0
epl-2.0       eclipse/epl      (?:eclipse public licen[cs]e|epl) <v>2 0
edl           eclipse          eclipse distribution licen[cs]e
cpl           common           common public licen[cs]e
cpal          attribution      common public attribution licen[cs]e
ipl           ibm              ibm public licen[cs]e
cddl          development      common development and distribution licen[cs]e
spl           sun              sun public licen[cs]e
eupl          european         european union public licen[cs]e
eupl          eupl             eupl <v>1 [012]
cecill        cecill           (?:licence )?cecill(?: [bc])?(?: licen[cs]e)?
artistic      artistic         (?:perl |clarified )?artistic licen[cs]e <v>[12](?: 0)?
afl           academic         academic free licen[cs]e
osl           software         open software licen[cs]e
ecl           educational      educational community licen[cs]e
boost         boost            boost software licen[cs]e
zlib          zlib             zlib (?:libpng )?licen[cs]e
libpng        libpng           libpng licen[cs]e
openssl       openssl/ssleay   (?:openssl|ssleay) licen[cs]e
openldap      openldap         openldap public licen[cs]e
curl          curl             curl licen[cs]e
icu           icu              icu licen[cs]e
unicode       unicode          unicode (?:inc )?licen[cs]e(?: agreement)?
psf           python/psf       (?:python software foundation|psf) licen[cs]e
php           php              php licen[cs]e
ruby          ruby             ruby licen[cs]e
vim           vim              vim licen[cs]e
zpl           zope             zope public licen[cs]e
postgresql    postgresql       postgresql licen[cs]e
sleepycat     sleepycat        sleepycat (?:public )?licen[cs]e
ncsa          ncsa             (?:university of illinois )?ncsa open source licen[cs]e
nasa          nasa             nasa open source agreement
w3c           w3c              w3c (?:software|document) (?:and document )?(?:notice and )?licen[cs]e
ms-pl         microsoft        microsoft public licen[cs]e
ms-rl         microsoft        microsoft reciprocal licen[cs]e
apsl          apple            apple public source licen[cs]e
qpl           qpl              q public licen[cs]e qpl|qpl <v>1 0
rpl           reciprocal       reciprocal public licen[cs]e
upl           permissive       universal permissive licen[cs]e
mulan         mulan            mulan (?:permissive software licen[cs]e|psl)
blue-oak      oak              blue oak model licen[cs]e
lppl          latex            latex project public licen[cs]e
ofl           font             (?:sil )?open font licen[cs]e
ipa-font      ipa              ipa font licen[cs]e
cern-ohl      cern             cern (?:open hardware licen[cs]e|ohl)
wtfpl         wtfpl            wtfpl(?: licen[cs]e)?
beerware      beerware/ware    beer ?ware licen[cs]e
unlicense     unlicense        (?:the )?unlicense
sspl          server           server side public licen[cs]e
busl          business         business source licen[cs]e
elastic       elastic          elastic licen[cs]e
polyform      polyform         polyform (?:noncommercial|shield|strict|perimeter|small business|free trial)
commons-clause commons         commons clause(?: licen[cs]e condition)?
hippocratic   hippocratic      hippocratic licen[cs]e
openrail      openrail/rail    (?:creativeml |bigscience )?open ?rail(?: m)? licen[cs]e
cc-by         cc               cc by [1-4] [05]|cc by licen[cs]e
cc-by-sa      cc               cc by sa(?: [1-4] [05])?
cc-by-nd      cc               cc by nd(?: [1-4] [05])?
cc-by-nc      cc               cc by nc(?: [1-4] [05])?
cc-by-nc-sa   cc               cc by nc sa(?: [1-4] [05])?
cc-by-nc-nd   cc               cc by nc nd(?: [1-4] [05])?
cc-by         commons          creative commons attribution
cc-by-sa      commons          creative commons attribution share ?alike
cc-by-nd      commons          creative commons attribution no ?deriv(?:s|atives|ative works)
cc-by-nc      commons          creative commons attribution non ?commercial
cc-by-nc-sa   commons          creative commons attribution non ?commercial share ?alike
cc-by-nc-nd   commons          creative commons attribution non ?commercial no ?deriv(?:s|atives|ative works)
cc-by         namensnennung    creative commons namensnennung
cc-by-sa      namensnennung    (?:creative commons )?namensnennung weitergabe unter gleichen bedingungen
cc-by-nc      namensnennung    (?:creative commons )?namensnennung nicht ?kommerziell
cc-by-sa      partage          (?:creative commons )?attribution partage dans les mêmes conditions
cc-by-nc      commerciale      (?:creative commons )?attribution pas d[ ’]utilisation commerciale
cc-by         commons          creative commons (?:atribución|reconocimiento)
cc-by-sa      atribución/reconocimiento  (?:creative commons )?(?:atribución|reconocimiento) compartir ?igual
cc-by-nc      atribución/reconocimiento  (?:creative commons )?(?:atribución|reconocimiento) no ?comercial
cc0           cc0              (?:creative commons )?cc0(?: 1 0)?(?: universal)?
cc0           zero             (?:creative commons|cc) zero
odbl          database/odbl    open database licen[cs]e|odbl
odc-by        commons/odc      open data commons attribution licen[cs]e|odc by
pddl          dedication       public domain dedication and licen[cs]e
cdla          community        community data licen[cs]e agreement
ogl           government       open government licen[cs]e
etalab        ouverte          licence ouverte(?: open licence)?
dl-de         datenlizenz      datenlizenz deutschland
free-art      art              free art licen[cs]e|licence art libre
"""

# Plain names of the three most common licenses.
PHRASE_PATTERNS = """
mit           mit              mit license
apache        apache           apache license
gpl           general          general public license
"""

FAMILY_PATTERNS = """
mit           mit              mit (?:licence|licen[cs]ed|lizenz|style licen[cs]e)
mit           mit              licen(?:se|ce|cia) mit
apache        apache           apache (?:licence|licen[cs]ed|lizenz|software licen[cs]e)
apache        apache           licen(?:se|ce|cia) apache
gpl           general          general public licence
gpl           gpl              (?:gnu )?gpl
gpl           publique         licence publique générale(?: gnu)?
gpl           pública          licencia pública general(?: de gnu)?
lgpl          lgpl             (?:gnu )?lgpl
agpl          agpl             (?:gnu )?agpl
gfdl          gfdl/fdl         gfdl|gnu fdl
bsd           bsd              bsd (?:style )?(?:licen[cs]ed?|lizenz)
bsd           bsd              licen(?:se|ce|cia) bsd
mpl           mozilla          mozilla public licen[cs]e
epl           eclipse          eclipse public licen[cs]e
cddl          cddl             cddl(?: 1 [01])?
artistic      artistic         under the (?:perl )?artistic licen[cs]e
cc            commons          creative commons
"""

RIGHTS_RESERVED_PATTERNS = """
proprietary   reserved         all rights reserved
proprietary   vorbehalten      alle rechte vorbehalten
proprietary   réservés         tous droits réservés
proprietary   reservados       todos los derechos reservados|todos os direitos reservados
proprietary   riservati        tutti i diritti riservati
proprietary   voorbehouden     alle rechten voorbehouden
proprietary   proprietary      proprietary and confidential|confidential and proprietary
proprietary   agreement        end user licen[cs]e agreement
proprietary   redistributed    may not be (?:published broadcast rewritten or )?redistributed
non-commercial only            for (?:personal )?non ?commercial (?:use|purposes) only
research-only research         for (?:academic )?research (?:use|purposes) only
public-domain domain           (?:released|placed|dedicated) (?:in|into|to) the public domain
public-domain domain           this (?:work|file|software|code|text) is in the public domain
public-domain gemeinfrei       (?:werk|text|datei) ist gemeinfrei
public-domain domaine          (?:placée?|versée?|tombée?) dans le domaine public
public-domain dominio          (?:es de|está en el) dominio público
"""

LICENSE_RULES = (
    *parse_rules(DENIAL_PATTERNS, "denial", priority=5, confidence=0.0),
    *parse_rules(SPDX_PATTERNS, "identifier", priority=4, confidence=1.0),
    *parse_rules(LICENSE_TEXT_PATTERNS, "sentence", priority=3, confidence=0.95),
    *parse_rules(URL_PATTERNS, "address", priority=3, confidence=0.9),
    *parse_rules(NAME_PATTERNS, "name", priority=2, confidence=0.85),
    *parse_rules(PHRASE_PATTERNS, "phrase", priority=1, confidence=0.7),
    *parse_rules(FAMILY_PATTERNS, "family", priority=1, confidence=0.6),
    *parse_rules(RIGHTS_RESERVED_PATTERNS, "reservation", priority=0, confidence=0.5),
)
