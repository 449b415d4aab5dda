"""Regex rules for detecting licences and rights statements.

Each rule is a line of the form ``label ; keywords ; pattern``. Patterns match against normalised
text (lowercase words separated by single spaces), so "CC BY-NC 4.0" becomes ``cc by nc 4 0``. They
match whole words only, and ``_`` is a single-word wildcard. Keywords act as a prefilter, so every
match must contain at least one of the rule's keywords. Ties are broken in favour of earlier rules.
"""

from collections.abc import Iterator
from enum import IntEnum
from typing import NamedTuple


class Priority(IntEnum):
    """Rule specificity. A match subsumes matches of equal or lower priority within its span."""

    HINT = 0
    FAMILY = 1
    NAME = 2
    WORDING = 3
    VERSION = 4


CONFIDENCE = {
    Priority.HINT: 0.3,
    Priority.FAMILY: 0.6,
    Priority.NAME: 0.8,
    Priority.WORDING: 0.9,
    Priority.VERSION: 1.0,
}


class Rule(NamedTuple):
    """A detection rule. Matches of a ``base`` rule are reported even when they are subsumed."""

    label: str
    keywords: tuple[str, ...]
    pattern: str
    priority: Priority
    base: bool = False


_BASE_PHRASES = """
cc-by ; cc ; cc by
gpl ; general ; general public license
reserved ; reserved ; all rights reserved
"""

_VERSIONS = r"""
apache-2.0 ; apache ; apache (software )?(licen[cs]e )?(version |v ?)?2 0
apache-2.0 ; apache ; apache (software )?licen[cs]e (version |v ?)?2
apache-2.0 ; apache ; apache org licenses license 2 0
apache-1.1 ; apache ; apache (software )?licen[cs]e (version |v ?)?1 1
apache-2.0-llvm ; llvm ; apache (licen[cs]e )?(version |v ?)?2 0 with llvm exceptions?
bsd-0-clause ; bsd 0bsd ; 0bsd|(zero|0) clause bsd( licen[cs]e)?|bsd (zero|0) clause( licen[cs]e)?
bsd-1-clause ; bsd ; bsd (1|one) clause( licen[cs]e)?|(1|one) clause bsd( licen[cs]e)?
bsd-2-clause ; bsd ; bsd (2|two) clause( licen[cs]e)?|(2|two) clause bsd( licen[cs]e)?
bsd-2-clause ; bsd freebsd ; (simplified bsd|freebsd) licen[cs]e
bsd-2-clause-patent ; bsd ; bsd (2 clause )?(plus )?patent( licen[cs]e)?
bsd-3-clause ; bsd ; bsd (3|three) clause( licen[cs]e)?|(3|three) clause bsd( licen[cs]e)?
bsd-3-clause ; bsd ; (new|modified|revised) bsd licen[cs]e
bsd-3-clause-clear ; bsd ; bsd 3 clause clear|clear bsd licen[cs]e
bsd-4-clause ; bsd ; bsd (4|four) clause( licen[cs]e)?|((4|four) clause|original) bsd licen[cs]e
mit-0 ; mit ; mit (0 licen[cs]e|no attribution)
mpl-2.0 ; mozilla mpl ; (mozilla public licen[cs]e|mpl) (version |v ?)?2( 0)?
mpl-1.1 ; mozilla mpl ; (mozilla public licen[cs]e|mpl) (version |v ?)?1 1
mpl-1.0 ; mozilla mpl ; (mozilla public licen[cs]e|mpl) (version |v ?)?1 0
epl-2.0 ; eclipse epl ; (eclipse public licen[cs]e|epl) (version |v ?)?2 0
epl-1.0 ; eclipse epl ; (eclipse public licen[cs]e|epl) (version |v ?)?1 0
epl-1.0 ; eclipse ; eclipse org legal epl v10
edl-1.0 ; eclipse ; eclipse distribution licen[cs]e( (version |v ?)?1 0)?
eupl-1.2 ; european eupl ; (european union public licen[cs]e|eupl) (version |v ?)?1 2
eupl-1.1 ; european eupl ; (european union public licen[cs]e|eupl) (version |v ?)?1 1
cddl-1.0 ; distribution cddl ; (common development and distribution licen[cs]e|cddl) (version )?1 0
cddl-1.1 ; distribution cddl ; (common development and distribution licen[cs]e|cddl) (version )?1 1
artistic-2.0 ; artistic ; artistic (licen[cs]e )?(version |v ?)?2 0
artistic-1.0 ; artistic ; artistic (licen[cs]e )?(version |v ?)?1 0
afl-3.0 ; academic afl ; (academic free licen[cs]e|afl) (version |v ?)?3 0
afl-2.1 ; academic afl ; (academic free licen[cs]e|afl) (version |v ?)?2 1
osl-3.0 ; software osl ; (open software licen[cs]e|osl) (version |v ?)?3 0
osl-2.1 ; software osl ; (open software licen[cs]e|osl) (version |v ?)?2 1
bsl-1.0 ; boost bsl ; (boost software licen[cs]e|bsl) (version |v ?)?1 0
busl-1.1 ; business busl ; (business source licen[cs]e|busl) (version |v ?)?1 1
sspl-1.0 ; server sspl ; (server side public licen[cs]e|sspl) (version |v ?)?1( 0)?
elastic-2.0 ; elastic elv2 ; elastic licen[cs]e (version |v ?)?2( 0)?|elv2
ecl-2.0 ; educational ; educational community licen[cs]e (version |v ?)?2 0
cecill-2.1 ; cecill ; cecill (licen[cs]e )?(version |v ?)?2 1
cecill-b ; cecill ; cecill b
cecill-c ; cecill ; cecill c
ofl-1.1 ; font ofl ; ((sil )?open font licen[cs]e|ofl) (version |v ?)?1 1
lppl-1.3 ; latex lppl ; (latex project public licen[cs]e|lppl) (either )?(version |v ?)?1 3[abc]?
odbl-1.0 ; database odbl ; (open database licen[cs]e|odbl) (version |v ?)?1 0
ogl-uk-3.0 ; government ; open government licen[cs]e (version |v ?)?3( 0)?
ogl-uk-2.0 ; government ; open government licen[cs]e (version |v ?)?2( 0)?
ogl-canada ; government ; open government licen[cs]e canada
cdla-permissive ; cdla community ; (cdla|community data licen[cs]e agreement) permissive
cdla-sharing ; cdla community ; (cdla|community data licen[cs]e agreement) sharing
cc0-1.0 ; cc0 ; cc0 1 0( universal)?( public domain dedication)?
cc0-1.0 ; creativecommons ; creativecommons org publicdomain zero 1 0
pdm-1.0 ; creativecommons mark ; creativecommons org publicdomain mark 1 0|public domain mark( 1 0)?
mulanpsl-2.0 ; mulan mulanpsl ; (mulan ?psl|mulan permissive software licen[cs]e) (version |v ?)?2
upl-1.0 ; permissive ; universal permissive licen[cs]e (upl )?(version |v ?)?1 0
blueoak-1.0.0 ; oak blueoak ; (blue oak model licen[cs]e|blueoak) (version )?1 0 0
zpl-2.1 ; zope zpl ; (zope public licen[cs]e|zpl) (version |v ?)?2 1
php-3.01 ; php ; php licen[cs]e (version |v ?)?3 01|version 3 01 of the php licen[cs]e
psf-2.0 ; python psf ; (python software foundation|psf) licen[cs]e (version |v ?)?2( 0)?
apsl-2.0 ; apple apsl ; (apple public source licen[cs]e|apsl) (version |v ?)?2 0
cern-ohl-2.0 ; cern ; cern (ohl [psw]|open hardware licen[cs]e) (version |v ?)?2( 0)?
dl-de-by-2.0 ; datenlizenz ; datenlizenz deutschland namensnennung( version)? 2 0
dl-de-zero-2.0 ; datenlizenz ; datenlizenz deutschland zero( version)? 2 0
etalab-2.0 ; ouverte etalab ; (licence ouverte|etalab) (version |v ?)?2 0
polyform-noncommercial ; polyform ; polyform non ?commercial( licen[cs]e)?
polyform-small-business ; polyform ; polyform small business( licen[cs]e)?
polyform-shield ; polyform ; polyform shield( licen[cs]e)?
classpath-exception ; classpath ; classpath exception
gcc-exception ; gcc ; gcc runtime library exception
autoconf-exception ; autoconf ; autoconf( configure script)? exception
bison-exception ; bison ; bison( parser skeleton)? exception
font-exception ; font ; gpl (with )?font exception
"""

_WORDINGS = r"""
mit ; hereby ; permission is hereby granted free of charge to any person obtaining a copy
mit ; substantial ; this permission notice shall be included in all copies or substantial portions
isc ; hereby ; distribute this software for any purpose with or without fee is hereby granted
bsd ; redistribution ; redistribution and use in source and binary forms
bsd ; redistributions ; redistributions of source code must retain the above copyright notice
bsd ; redistributions ; redistributions in binary form must reproduce the above copyright notice
bsd-3-clause ; endorse ; neither the name of (_ ){1,12}may be used to endorse or promote products
bsd-4-clause ; advertising ; all advertising materials mentioning features or use of this software
apache-2.0 ; asf ; licensed to the apache software foundation asf under one or more contributor
apache-2.0 ; applicable ; unless required by applicable law or agreed to in writing software
apache-2.0 ; reproduction ; terms and conditions for use reproduction and distribution
gpl ; redistribute ; redistribute it and or modify it under the terms of the gnu general public
lgpl ; redistribute ; redistribute it and or modify it under the terms of the gnu (lesser|library)
agpl ; affero ; redistribute it and or modify it under the terms of the gnu affero
gfdl ; invariant ; with no invariant sections (with )?no front cover texts
mpl-2.0 ; mpl ; if a copy of the mpl was not distributed with this file
mpl-2.0-no-copyleft-exception ; incompatible ; form is incompatible with secondary licenses
epl ; accompanying ; the accompanying materials are made available under the terms of the eclipse
zlib ; misrepresented ; the origin of this software must not be misrepresented
zlib ; plainly ; altered source versions must be plainly marked as such
bsl-1.0 ; hereby ; hereby granted free of charge to any person or organization obtaining a copy
unlicense ; unencumbered ; free and unencumbered software released into the public domain
beerware ; beer ; you think this stuff is worth it you can buy me a beer in return
json ; evil ; the software shall be used for good not evil
postgresql ; hereby ; without fee and without a written agreement is hereby granted
hpnd ; hereby ; its documentation for any purpose and without fee is hereby granted
hpnd ; hereby ; its documentation for any purpose is hereby granted without fee
x11 ; consortium ; the name of the x consortium shall not be used in advertising
ncsa ; restriction ; to deal with the software without restriction
openssl ; openssl ; this product includes software developed by the openssl project
ofl ; font ; neither the font software nor any of its individual components
ofl ; font ; with reserved font names?
ms-pl ; governs ; this license governs use of the accompanying software
fsfap ; royalty ; are permitted in any medium without royalty provided the copyright notice
fsful ; unlimited ; gives unlimited permission to copy (and or )?distribute
sqlite-blessing ; blessing ; in place of a legal notice here is a blessing
cc0 ; waived ; has waived all copyright and related or neighbou?ring rights
unicode ; unicode ; obtaining a copy of the unicode data files
w3c ; licensee ; by obtaining (using )?and or copying this work you the licensee agree
public-domain ; domain ; (released|dedicated|placed) (this work )?(in|into|to) the public domain
us-government-work ; government ; (is a )?work of the (united states|u s|us) (federal )?government
not-public-domain ; domain ; (is|are) not (in|part of) the public domain
no-copying ; reproduced ; no part of this _ may be (reproduced|copied or reproduced)
no-copying ; rewritten ; may not be published broadcast rewritten or redistributed
no-copying ; prohibited ; unauthori[sz]ed (copying|reproduction) (_ ){0,12}prohibited
no-copying ; prohibited ; unauthori[sz]ed (use|distribution) (_ ){0,12}prohibited
no-copying ; prohibited ; reproduction in whole or in part (_ ){0,8}prohibited
no-copying ; written ; not be (copied|reproduced) (_ ){0,10}without (_ ){0,3}written
no-copying ; redistribute ; do not (copy or )?redistribute
no-copying ; nachdruck ; nachdruck (_ ){0,4}(verboten|nur mit (_ )?genehmigung)
no-copying ; interdite ; reproduction (_ ){0,6}interdite
no-copying ; prohibida ; prohibida (su|la) reproducci[oó]n
no-ai-training ; train training ; not be used (to train|for training) (_ ){0,3}(ai|models?)
no-ai-training ; noai noimageai ; noai|noimageai
no-text-mining ; mining ; text and data mining (_ ){0,8}(prohibited|not permitted)
no-text-mining ; mining ; reserved including (those )?for text and data mining
no-text-mining ; tdm ; tdm reservation 1
noncommercial ; commercial noncommercial ; for (personal )?non ?commercial (use|purposes) only
noncommercial ; commercial ; not for commercial use
noncommercial ; commercial ; commercial use is (strictly )?(prohibited|forbidden)
research-only ; research ; for (academic )?research (use|purposes) only
personal-use ; personal ; for (your )?(own )?personal use only
educational-use ; educational ; for educational (use|purposes) only
evaluation-only ; evaluation ; for evaluation (use|purposes) only
"""

_NAMES = r"""
mit ; mit ; mit (style )?licen[cs]ed?|licen[cs]e (identifier )?mit
mit ; mit ; opensource org licenses mit( license)?
mit ; expat ; expat licen[cs]e
isc ; isc ; isc licen[cs]ed?|licen[cs]e (identifier )?isc
x11 ; x11 ; x11 licen[cs]e
zlib ; zlib ; zlib (libpng )?licen[cs]e|licen[cs]e identifier zlib
libpng ; libpng ; libpng licen[cs]e
curl ; curl ; curl licen[cs]e
ncsa ; ncsa ; ncsa (open source )?licen[cs]e
postgresql ; postgresql ; postgresql licen[cs]e
openssl ; openssl ssleay ; (openssl|ssleay) licen[cs]e
openldap ; openldap ; openldap public licen[cs]e
sleepycat ; sleepycat ; sleepycat (public )?licen[cs]e
unlicense ; unlicense ; the unlicense|unlicense org|licen[cs]e (identifier )?unlicense
wtfpl ; wtfpl ; wtfpl
beerware ; beerware beer ; beer ?ware licen[cs]e
ruby ; ruby ; ruby (s )?licen[cs]e
perl ; perl ; under the same terms as perl( 5)? itself
vim ; vim ; vim licen[cs]e
tcl ; tcl ; tcl (tk )?licen[cs]e
icu ; icu ; icu licen[cs]e
ijg ; jpeg ; independent jpeg group (s )?licen[cs]e
imagemagick ; imagemagick ; imagemagick licen[cs]e
ftl ; freetype ; freetype (project )?licen[cs]e
unicode ; unicode ; unicode (inc )?(licen[cs]e|terms of use)
w3c ; w3c ; w3c (software |document )(and document )?(notice and )?licen[cs]e
ms-pl ; microsoft pl ; microsoft public licen[cs]e|ms pl
ms-rl ; microsoft rl ; microsoft reciprocal licen[cs]e|ms rl
cpl ; common ; common public licen[cs]e
cpal ; attribution ; common public attribution licen[cs]e
ipl ; ibm ; ibm public licen[cs]e
npl ; netscape ; netscape public licen[cs]e
spl ; sun ; sun public licen[cs]e
sissl ; sun ; sun industry standards source licen[cs]e
qpl ; q ; q public licen[cs]e
rpl ; reciprocal ; reciprocal public licen[cs]e
lpl ; lucent ; lucent public licen[cs]e
nasa ; nasa ; nasa open source agreement
nokia ; nokia ; nokia open source licen[cs]e
efl ; eiffel ; eiffel forum licen[cs]e
erlpl ; erlang ; erlang public licen[cs]e
wxwindows ; wxwindows ; wxwindows (library )?licen[cs]e
aladdin ; aladdin ; aladdin free public licen[cs]e
ipa ; ipa ; ipa font licen[cs]e
ubuntu-font ; ubuntu ; ubuntu font licen[cs]e
bitstream-vera ; bitstream ; bitstream vera (fonts )?(licen[cs]e|copyright)
hippocratic ; hippocratic ; hippocratic licen[cs]e
parity ; parity ; parity public licen[cs]e
prosperity ; prosperity ; prosperity public licen[cs]e
fsl ; functional ; functional source licen[cs]e
fair-source ; fair ; fair source licen[cs]e
commons-clause ; commons ; commons clause
confluent-community ; confluent ; confluent community licen[cs]e
rsal ; redis ; redis source available licen[cs]e
cal ; cryptographic ; cryptographic autonomy licen[cs]e
openrail ; openrail rail ; (creativeml |bigscience )?open ?rail (m|licen[cs]e)
rail ; responsible ; responsible ai licen[cs]e
solderpad ; solderpad ; solderpad hardware licen[cs]e
tapr-ohl ; tapr ; tapr open hardware licen[cs]e
odc-by ; commons odc ; open data commons attribution licen[cs]e|odc by
pddl ; dedication pddl ; public domain dedication and licen[cs]e|odc pddl
nlod ; norwegian ; norwegian licen[cs]e for open government data
iodl ; italian ; italian open data licen[cs]e
open-parliament ; parliament ; open parliament licen[cs]e
open-publication ; publication ; open publication licen[cs]e
open-game ; game gaming ; open (game|gaming) licen[cs]e
free-art ; art ; free art licen[cs]e|licence art libre
design-science ; science ; design science licen[cs]e
gutenberg ; gutenberg ; project gutenberg (tm )?licen[cs]e
crown-copyright ; crown ; crown copyright
cc0 ; cc0 commons ; cc0|creative commons zero
eula ; eula agreement ; end user licen[cs]e agreement|eula
proprietary ; proprietary ; proprietary and confidential|confidential and proprietary
proprietary ; proprietary ; proprietary (software )?licen[cs]e
"""

_FAMILIES = r"""
apache ; apache ; apache (software )?licen[cs]e
bsd ; bsd ; bsd (style |like )?licen[cs]ed?
mpl ; mozilla ; mozilla public licen[cs]e
epl ; eclipse ; eclipse public licen[cs]e
eupl ; european eupl ; european union public licen[cs]e|eupl
cddl ; distribution cddl ; common development and distribution licen[cs]e|cddl licen[cs]e
artistic ; artistic ; (perl|clarified|under the|terms of the) artistic licen[cs]e
afl ; academic ; academic free licen[cs]e
osl ; software ; open software licen[cs]e
bsl ; boost ; boost software licen[cs]e
busl ; business ; business source licen[cs]e
sspl ; server ; server side public licen[cs]e
elastic ; elastic ; elastic licen[cs]e
ecl ; educational ; educational community licen[cs]e
cecill ; cecill ; cecill
ofl ; font ; (sil )?open font licen[cs]e
lppl ; latex ; latex project public licen[cs]e
odbl ; database odbl ; open database licen[cs]e|odbl
ogl ; government ; open government licen[cs]e
upl ; permissive ; universal permissive licen[cs]e
zpl ; zope ; zope public licen[cs]e
php ; php ; php licen[cs]e
psf ; python psf ; (python software foundation|psf) licen[cs]e
apsl ; apple ; apple public source licen[cs]e
cern-ohl ; cern ; cern (ohl|open hardware licen[cs]e)
reserved ; vorbehalten ; alle rechte vorbehalten
reserved ; droits ; tous droits r[eéÉ]serv[eéÉ]s
reserved ; reservados ; todos los derechos reservados|reservados todos los derechos
reserved ; reservados ; todos os direitos reservados
reserved ; riservati ; tutti i diritti (sono )?riservati
reserved ; voorbehouden ; alle rechten voorbehouden
reserved ; wszelkie ; wszelkie prawa zastrze[zż]one
reserved ; права ; [Вв]се права защищены
"""

_HINTS = r"""
copyright ; copyright ; copyright (c |© ?)?(19|20)\d\d
copyright ; © ; © (19|20)\d\d
copyright ; copyright ; protected (by|under) (international )?copyright
creative-commons ; commons ; creative commons( licen[cs]e)?
some-rights-reserved ; reserved ; some rights reserved
public-domain ; domain ; in the public domain
copyleft ; copyleft ; copyleft
fair-use ; fair ; fair use (notice|disclaimer|doctrine)
by-permission ; permission ; (used|reprinted|reproduced) (by|with) permission
see-license-file ; license licence ; see (the )?(file )?licen[cs]e (file|txt|md|for details)
see-license-file ; copying ; see (the )?(file )?copying (file|txt|md|for details)
dual-license ; dual ; dual licen[cs]ed
"""

# Creative Commons licence abbreviations, mapped to patterns for their full names.
_CREATIVE_COMMONS = {
    "by nc nd": "attribution non ?commercial no ?deriv(s|atives|ative works)",
    "by nc sa": "attribution non ?commercial share ?alike",
    "by nc": "attribution non ?commercial",
    "by nd": "attribution no ?deriv(s|atives|ative works)",
    "by sa": "attribution share ?alike",
    "by": "attribution",
}
_CREATIVE_COMMONS_VERSIONS = ("4.0", "3.0", "2.5", "2.0", "1.0")

# GNU licences as (abbreviation, prefilter keyword, full-name pattern, versions).
_GNU = (
    ("agpl", "affero", "affero general public licen[cs]e", ("3.0",)),
    (
        "lgpl",
        "general",
        "(lesser|library) general public licen[cs]e",
        ("3.0", "2.1", "2.0"),
    ),
    ("gpl", "general", "general public licen[cs]e", ("3.0", "2.0", "1.0")),
    ("gfdl", "documentation", "free documentation licen[cs]e", ("1.3", "1.2", "1.1")),
)
_PUBLISHER = "( as published by the free software foundation)?( either)?"
_OR_LATER = (
    "( of the licen[cs]e)? or (at your option )?(any )?(later|newer|higher)( version)?"
)


def parse_rules(
    table: str, priority: Priority, *, base: bool = False
) -> Iterator[Rule]:
    """Parse lines of the form ``label ; keywords ; pattern`` into rules."""
    for line in table.strip().splitlines():
        label, keywords, pattern = line.split(" ; ")
        yield Rule(label, tuple(keywords.split()), pattern, priority, base)


def _build_creative_commons_rules() -> Iterator[Rule]:
    keywords = ("cc", "commons", "creativecommons")
    for abbr, full_name in _CREATIVE_COMMONS.items():
        label = f"cc {abbr}".replace(" ", "-")
        name = f"((cc|creativecommons org licenses) {abbr}|creative commons ({full_name}|{abbr}))"
        for version in _CREATIVE_COMMONS_VERSIONS:
            pattern = f"{name} (licen[cs]e )?(version |v ?)?{version.replace('.', ' ')}"
            yield Rule(f"{label}-{version}", keywords, pattern, Priority.VERSION)
        yield Rule(label, keywords, name, Priority.FAMILY)


def _build_gnu_rules() -> Iterator[Rule]:
    for abbr, keyword, full_name, versions in _GNU:
        name = f"(gnu )?({full_name}( {abbr})?|{abbr})"
        for version in versions:
            major, minor = version.split(".")
            keywords = (keyword, abbr, f"{abbr}{major}", f"{abbr}v{major}")
            version_pattern = f"{major}( 0)?" if minor == "0" else f"{major} {minor}"
            pattern = (
                f"({name}{_PUBLISHER} (version |v ?)?|(gnu )?{abbr}v?){version_pattern}"
            )
            label = f"{abbr}-{version}"
            yield Rule(
                f"{label}-or-later", keywords, pattern + _OR_LATER, Priority.VERSION
            )
            yield Rule(label, keywords, pattern, Priority.VERSION)
        yield Rule(abbr, (keyword, abbr), name, Priority.FAMILY)


RULES = (
    *parse_rules(_BASE_PHRASES, Priority.FAMILY, base=True),
    *_build_gnu_rules(),
    *_build_creative_commons_rules(),
    *parse_rules(_VERSIONS, Priority.VERSION),
    *parse_rules(_WORDINGS, Priority.WORDING),
    *parse_rules(_NAMES, Priority.NAME),
    *parse_rules(_FAMILIES, Priority.FAMILY),
    *parse_rules(_HINTS, Priority.HINT),
)
