"""Licence detection rules, ordered from highest to lowest priority.

Patterns match normalized text: A-Z is lowercased and each run of ASCII symbols becomes one space, so
"CC BY-SA 4.0" becomes ``cc by sa 4 0``. Each line has a label, prefilter keywords (every match must contain
at least one) and a pattern. A label may reference the pattern's capture groups, such as a version.
"""

from typing import NamedTuple


class LicenseRule(NamedTuple):
    """A licence detection rule. When detections overlap, the higher ``priority`` (0 to 1) takes precedence."""

    label: str
    keywords: tuple[str, ...]
    pattern: str
    priority: float


# Macros expanded in the patterns below.
_PATTERN_MACROS = {
    "<license>": "licen[cs]e",
    "<v>": "(?:version |ver |v ?)?",
    "<dotted>": r"(\d) (\d)",
    "<gap>": r"(?: \S+){0,8}?",
    "<later>": "(?:or (?:at your option )?(?:any )?(?:later|newer|higher))",
    "<under>": "(?:licen[cs]ed|released|distributed|available|published|provided) under"
    "(?: the terms of)?(?: the| an?)?",
    "<cc>": "creative commons(?: licen[cs]e)?",
    "<nc>": "non ?commercial",
    "<sa>": "share ?alike",
    "<nd>": "no ?deriv(?:s|atives?)(?: works)?",
    "<fsf>": "as published by the free software foundation",
    "<osi>": "opensource org licenses?",
}


def _parse_rules(priority: float, table: str) -> list[LicenseRule]:
    for macro, expansion in _PATTERN_MACROS.items():
        table = table.replace(macro, expansion)
    lines = (line.split(maxsplit=2) for line in table.strip().splitlines())
    return [
        LicenseRule(label, tuple(keywords.split(",")), pattern, priority)
        for label, keywords, pattern in lines
    ]


# Machine-readable SPDX tags.
_TAG_RULES = r"""
\1-\2.\3-or-later  spdx  spdx <license> identifier ([al]?gpl|gfdl) <dotted> or later
\1-\2.\3           spdx  spdx <license> identifier ([al]?gpl|gfdl) <dotted>(?: only)?
\1-\2.\3           spdx  spdx <license> identifier (apache|mpl|epl|cddl|eupl|artistic|osl|afl|ofl|bsl|busl|sspl) <dotted>
bsd-\1-clause      spdx  spdx <license> identifier bsd ([1-4]) clause
cc-by-nc-\1-\2.\3  spdx  spdx <license> identifier cc by nc (sa|nd) <dotted>
cc-by-\1-\2.\3     spdx  spdx <license> identifier cc by (sa|nd|nc) <dotted>
cc-by-\1.\2        spdx  spdx <license> identifier cc by <dotted>
cc0-1.0            spdx  spdx <license> identifier cc0 1 0
mit-0              spdx  spdx <license> identifier mit 0
ms-\1              spdx  spdx <license> identifier ms ([pr]l)
\1                 spdx  spdx <license> identifier (mit|isc|zlib|0bsd|unlicense|wtfpl|ncsa|postgresql|x11|curl)
"""

# Sentences from licence texts and their standard notices.
_LICENSE_TEXT_RULES = r"""
agpl-\1.0-or-later   affero          gnu affero general public <license> <fsf> either version (\d)<gap> <later>
lgpl-2.1-or-later    lesser          gnu lesser general public <license> <fsf> either version 2 1<gap> <later>
lgpl-3.0-or-later    lesser          gnu lesser general public <license> <fsf> either version 3<gap> <later>
lgpl-2.0-or-later    gnu             gnu library general public <license> <fsf> either version 2<gap> <later>
gpl-\1.0-or-later    gnu             gnu general public <license> <fsf> either version ([123])<gap> <later>
gpl-\1.0             gnu             gnu general public <license> <fsf> version ([123])
gpl-\1.0             gnu             gnu general public <license> version ([123])(?: only)? <fsf>
gpl-3.0              copyleft        the gnu general public <license> is a free copyleft <license> for software
agpl-3.0             copyleft        the gnu affero general public <license> is a free copyleft <license>
gpl-2.0              gnu             gnu general public <license> version 2 june 1991
gpl-3.0              gnu             gnu general public <license> version 3 29 june 2007
lgpl-2.1             lesser          gnu lesser general public <license> version 2 1 february 1999
lgpl-3.0             lesser          gnu lesser general public <license> version 3 29 june 2007
gfdl-\1.\2           gnu             modify this document under the terms of the gnu free documentation <license> <v><dotted>
classpath-exception  exception       as a special exception the copyright holders of this library give you permission to link
apache-2.0           apache          apache <license> version 2 0 the <license> you may not use this file except in compliance
apache-2.0           apache          apache <license> version 2 0 january 2004
apache-2.0           asf             licen[cs]ed to the apache software foundation asf under one or more contributor
apache-1.1           apache          the apache software <license> version 1 1
mit                  hereby          permission is hereby granted free of charge to any person obtaining a copy of this software
x11                  consortium      the name of the x consortium shall not be used in advertising
isc                  hereby          distribute this software for any purpose with or without fee is hereby granted provided that
0bsd                 hereby          distribute this software for any purpose with or without fee is hereby granted the software is
bsd                  redistribution  redistribution and use in source and binary forms with or without modification are permitted
bsd-3-clause         endorse         neither the name of<gap> nor the names of its contributors may be used to endorse
bsd-4-clause         advertising     all advertising materials mentioning features or use of this software must display
bsl-1.0              hereby          permission is hereby granted free of charge to any person or organization obtaining a copy
zlib                 misrepresented  the origin of this software must not be misrepresented
postgresql           hereby          for any purpose without fee and without a written agreement is hereby granted
hpnd                 hereby          this software and its documentation for any purpose and without fee is hereby granted
mpl-2.0              mozilla         this source code form is subject to the terms of the mozilla public <license> <v>2 0
mpl-1.1              mozilla         the contents of this file are subject to the mozilla public <license> <v>1 1
epl-\1.\2            eclipse         accompanying materials are made <under> eclipse public <license> <v><dotted>
cddl                 distribution    this file are subject to the terms of the common development and distribution <license>
ofl-\1.\2            sil             this font software is <under> sil open font <license> <v><dotted>
openssl              openssl         this product includes software developed by the openssl project
unlicense            unencumbered    this is free and unencumbered software released into the public domain
beerware             beer            you think this stuff is worth it you can buy me a beer
json                 evil            the software shall be used for good not evil
blessing             blessing        in place of a legal notice here is a blessing
fsfap                royalty         with or without modification are permitted in any medium without royalty
cc0-1.0              waived          has waived all copyright and related or neighbou?ring rights
artistic             perl            under the same terms as perl itself
lppl                 latex           modified under the conditions of the latex project public <license>
project-gutenberg    ebook           this ebook is for the use of anyone anywhere
ogl-uk               sector          contains public sector information <under> open government <license>
"""

# URLs of published licences.
_URL_RULES = r"""
cc-by-nc-\1-\2.\3  creativecommons   creativecommons org licenses by nc (sa|nd) <dotted>
cc-by-\1-\2.\3     creativecommons   creativecommons org licenses by (sa|nd|nc) <dotted>
cc-by-\1.\2        creativecommons   creativecommons org licenses by <dotted>
cc0-1.0            creativecommons   creativecommons org publicdomain zero 1 0
public-domain      creativecommons   creativecommons org (?:publicdomain mark|licenses publicdomain)
apache-\1.\2       apache            apache org licenses license <dotted>
\1-\2.\3           gnu               gnu org licenses (?:old licenses )?([al]?gpl) <dotted>
\1                 gnu               gnu org (?:licenses|copyleft) ([al]?gpl)
gfdl               gnu               gnu org (?:licenses|copyleft) fdl
mit                opensource        <osi> mit
isc                opensource        <osi> isc
bsd-\1-clause      opensource        <osi> bsd ([23]) clause
\1-\2.\3           opensource        <osi> ([al]?gpl|apache|mpl|epl|cddl|osl|afl) <dotted>
mit                mit               mit license org
mpl-\1.\2          mozilla           mozilla org (?:en us )?mpl <dotted>
epl-1.0            eclipse           eclipse org legal epl v10
epl-2.0            eclipse           eclipse org legal epl 2 0
bsl-1.0            boost             boost org license 1 0
odbl-1.0           opendatacommons   opendatacommons org licenses odbl
odc-by-1.0         opendatacommons   opendatacommons org licenses by
pddl-1.0           opendatacommons   opendatacommons org licenses pddl
ogl-uk             nationalarchives  nationalarchives gov uk doc open government <license>
ofl                sil               scripts sil org ofl
unlicense          unlicense         unlicense org
wtfpl              wtfpl             wtfpl net
php                php               php net license 3 01
unicode            unicode           unicode org (?:copyright|license)
"""

# Licence names with a version or variant.
_VERSIONED_NAME_RULES = r"""
agpl-\1.0-or-later  affero        (?:gnu )?affero general public <license> <v>([13])(?: 0)? <later>
agpl-\1.0           affero        (?:gnu )?affero general public <license>(?: agpl)? <v>([13])(?: 0)?
lgpl-2.1-or-later   lesser        (?:gnu )?lesser general public <license> <v>2 1 <later>
lgpl-2.1            lesser        (?:gnu )?lesser general public <license>(?: lgpl)? <v>2 1
lgpl-3.0            lesser        (?:gnu )?lesser general public <license>(?: lgpl)? <v>3(?: 0)?
lgpl-2.0            general       (?:gnu )?(?:library|lesser) general public <license> <v>2(?: 0)?
gpl-\1.0-or-later   general       (?:gnu )?(?<!lesser )(?<!library )general public <license> <v>([123])(?: 0)? <later>
gpl-\1.0            general       (?:gnu )?general public <license>(?: gpl)? <v>([123])(?: 0)?
gpl-\1.0            gnu           version ([123])(?: 0)? of the gnu general public <license>
gpl-\1.0            gpl           (?:gnu )?gpl <v>([123])(?: 0)?
gpl-\1.0            gplv2,gplv3   gplv([23])
agpl-3.0            agpl,agplv3   agpl(?:v| <v>)3(?: 0)?
lgpl-2.1            lgpl,lgplv2   lgpl(?:v| <v>)2 1
lgpl-3.0            lgpl,lgplv3   lgpl(?:v| <v>)3(?: 0)?
gfdl-\1.\2          gnu,gfdl      (?:gnu free documentation <license>|gfdl) <v><dotted>
apache-\1.\2        apache        apache (?:software )?<license> <v><dotted>
apache-2.0          apache        apache <v>2(?: 0)? <license>
apache-2.0          apache        <under> apache <v>2(?: 0)?
mpl-\1.\2           mozilla,mpl   (?:mozilla public <license>|mpl) <v><dotted>
epl-\1.\2           eclipse       eclipse public <license> <v><dotted>
edl-1.0             eclipse       eclipse distribution <license> <v>1 0
cddl-\1.\2          cddl          cddl <v><dotted>
cpl-1.0             common        common public <license> <v>1 0
eupl-\1.\2          eupl,union    (?:european union public <license>|eupl) <v><dotted>
cecill-\1           cecill        cecill ([bc])
cecill-\1.\2        cecill        cecill(?: <license>)? <v><dotted>
osl-\1.\2           software      open software <license> <v><dotted>
afl-\1.\2           academic      academic free <license> <v><dotted>
ecl-\1.\2           educational   educational community <license> <v><dotted>
apsl-\1.\2          apple         apple public source <license> <v><dotted>
artistic-\1.\2      artistic      artistic <license> <v><dotted>
zpl-\1.\2           zope          zope public <license>(?: zpl)? <v><dotted>
lppl-\1.\2          latex         latex project public <license> <v><dotted>[abc]?
ofl-\1.\2           font          (?:sil )?open font <license> <v><dotted>
bsl-1.0             boost         boost software <license> <v>1 0
busl-1.1            business      business source <license> <v>1 1
elastic-2.0         elastic       elastic <license> <v>2(?: 0)?
upl-1.0             permissive    universal permissive <license>(?: upl)? <v>1 0
mulanpsl-2.0        mulan         mulan (?:psl|permissive software <license>) <v>2
blueoak-1.0.0       oak           blue oak model <license> <v>1 0 0
cdla-\1-\2.\3       agreement     community data <license> agreement (permissive|sharing) <v><dotted>
bsd-\1-clause       bsd           bsd ([234]) clause(?: <license>)?
bsd-\1-clause       bsd           ([234]) clause bsd(?: <license>)?
bsd-2-clause        bsd,freebsd   (?:simplified bsd|two clause bsd|freebsd) <license>
bsd-3-clause        bsd           (?:new|modified|revised|three clause) bsd <license>
bsd-4-clause        bsd           (?:original|old|four clause) bsd <license>
0bsd                bsd           (?:zero clause bsd|bsd zero clause)(?: <license>)?
mit-0               mit           mit no attribution(?: <license>)?
cc-by-nc-\1-\2.\3   cc            cc by nc (sa|nd) <v><dotted>
cc-by-\1-\2.\3      cc            cc by (sa|nd|nc) <v><dotted>
cc-by-\1.\2         cc            cc by <v><dotted>
cc-by-nc-sa-\1.\2   attribution   <cc> attribution <nc> <sa> <v><dotted>
cc-by-nc-nd-\1.\2   attribution   <cc> attribution <nc> <nd> <v><dotted>
cc-by-nc-\1.\2      attribution   <cc> attribution <nc> <v><dotted>
cc-by-sa-\1.\2      attribution   <cc> attribution <sa>(?: <license>)? <v><dotted>
cc-by-nd-\1.\2      attribution   <cc> attribution <nd> <v><dotted>
cc-by-\1.\2         attribution   <cc> attribution(?: <license>)? <v><dotted>
cc0-1.0             cc0           cc0 1 0(?: universal)?
ogl-uk-\1.0         government    open government <license> <v>([123])(?: 0)?
etalab-2.0          ouverte       licence ouverte(?: open licence)? <v>2 0
dl-de-by-2.0        datenlizenz   datenlizenz deutschland<gap> namensnennung<gap> 2 0
dl-de-zero-2.0      datenlizenz   datenlizenz deutschland<gap> zero<gap> 2 0
"""

# Unversioned licence names in English, German, French, Spanish, Italian and Portuguese.
_NAME_RULES = r"""
agpl               affero                     (?:gnu )?affero (?:general public <license>|gpl)
lgpl               general                    (?:gnu )?(?:lesser|library) general public <license>
gpl                gnu                        gnu (?:general public <license>|public <license>|gpl)
\1                 gpl,lgpl,agpl              <under> ([al]?gpl)
gpl                gnu                        licence publique générale gnu
gpl                gnu                        licencia pública general(?: de)? gnu
gpl                gnu                        allgemeinen? (?:ö|Ö)ffentlichen? gnu lizenz
gfdl               gnu                        gnu (?:free documentation <license>|fdl)
gfdl               gnu                        gnu lizenz für freie dokumentation
gfdl               gnu                        licence de documentation libre gnu
apache             apache                     apache (?:software )?<license>
mit                mit,expat                  (?:mit|expat) licen[cs]ed?
mit                mit                        <under> mit
mit                mit                        (?:<license>|licencia|licenza|licença) mit
mit                lizenz                     unter der mit lizenz
isc                isc                        isc <license>
bsd                bsd                        bsd(?: style| like)? licen[cs]ed?
mpl                mozilla                    mozilla public <license>
npl                netscape                   netscape public <license>
epl                eclipse                    eclipse public <license>
cddl               distribution               common development and distribution <license>
cpal               attribution                common public attribution <license>
ipl                ibm                        ibm public <license>
spl                sun                        sun public <license>
qpl                q                          q public <license>
rpl                reciprocal                 reciprocal public <license>
eupl               union                      european union public <license>
ms-pl              microsoft                  microsoft (?:public|permissive) <license>
ms-rl              microsoft                  microsoft reciprocal <license>
ncsa               ncsa                       (?:university of illinois )?ncsa open source <license>
nasa               nasa                       nasa open source agreement
psf                python,psf                 (?:python software foundation|psf) <license>
php                php                        php <license>
ruby               ruby                       ruby <license>
postgresql         postgresql                 postgresql <license>
openssl            openssl                    openssl <license>
oldap              openldap                   openldap public <license>
sleepycat          sleepycat                  sleepycat (?:public )?<license>
zlib               zlib                       zlib(?: libpng)? <license>
x11                x11                        x11 <license>
vim                vim                        vim <license>
w3c                w3c                        w3c (?:software(?: notice)? and )?(?:document )?<license>
unicode            unicode                    unicode(?: inc)? <license>
bsl-1.0            boost                      boost software <license>
artistic           artistic                   (?:<under>|perl) artistic <license>
ofl                font                       (?:sil )?open font <license>
ufl                ubuntu                     ubuntu font <license>
unlicense          unlicense                  the unlicense
wtfpl              wtfpl                      wtfpl
beerware           beer,beerware              beer ?ware <license>
sspl               server                     server side public <license>
commons-clause     commons                    commons clause <license> condition
polyform-\1        polyform                   polyform (noncommercial|shield|strict|perimeter) <license>
hippocratic        hippocratic                hippocratic <license>
openrail           openrail,rail              (?:creativeml|bigscience|bigcode) open ?rail(?: m)?
odbl               database,odbl              (?:open database <license>|odbl)
odc-by             commons                    open data commons attribution <license>
pddl               dedication                 public domain dedication and <license>
opl                publication                open publication <license>
fal                art                        (?:free art <license>|licence art libre)
ogl-canada         canada                     open government <license>(?: –)? canada
ogl-uk             government                 open government <license>
project-gutenberg  gutenberg                  project gutenberg(?: tm)? <license>
cc-by-nc-\1        cc                         cc by nc (sa|nd)
cc-by-\1           cc                         cc by (sa|nd|nc)
cc-by-nc-sa        attribution                (?:<cc> )?attribution <nc> <sa>
cc-by-nc-nd        attribution                (?:<cc> )?attribution <nc> <nd>
cc-by-nc           attribution                (?:<cc> )?attribution <nc>
cc-by-sa           attribution                (?:<cc> )?attribution <sa>
cc-by-nd           attribution                (?:<cc> )?attribution <nd>
cc-by-nc           namensnennung              (?:<cc> )?namensnennung (?:nicht ?kommerziell|keine kommerzielle nutzung)
cc-by-sa           namensnennung              (?:<cc> )?namensnennung weitergabe unter gleichen bedingungen
cc-by-nd           namensnennung              (?:<cc> )?namensnennung keine ?bearbeitung(?:en)?
cc-by-nc           commerciale                (?:<cc> )?(?:attribution|paternité) pas d[ ’]utilisation commerciale
cc-by-sa           partage                    (?:<cc> )?(?:attribution|paternité) partage dans les mêmes conditions
cc-by-nd           modification               (?:<cc> )?(?:attribution|paternité) pas de modification
cc-by-nc           atribución,reconocimiento  (?:<cc> )?(?:atribución|reconocimiento) no ?comercial
cc-by-sa           atribución,reconocimiento  (?:<cc> )?(?:atribución|reconocimiento) compartir ?igual
cc-by-nd           atribución,reconocimiento  (?:<cc> )?(?:atribución|reconocimiento) sin ?(?:obra ?)?derivadas?
cc-by-sa           attribuzione               (?:<cc> )?attribuzione condividi allo stesso modo
cc-by-sa           atribuição                 (?:<cc> )?atribuição compartilha ?igual
cc-by              commons                    <cc> (?:attribution|namensnennung|paternité|atribución|attribuzione)
cc0-1.0            cc0,zero                   (?:cc0|cc zero|<cc> zero)
public-domain      domain                     (?:released|dedicated|placed|donated) (?:in|into|to) the public domain
public-domain      domain                     this (?:work|file|code|image|text|software) is in the public domain
public-domain      domain                     public domain mark
public-domain      gemeinfrei                 (?:ist|sind) gemeinfrei
public-domain      domaine                    (?:placée?|est) dans le domaine public
public-domain      dominio                    (?:obra es de|está en el) dominio público
us-government      government                 is a work of the (?:united states|u s) (?:federal )?government
"""

# Usage restrictions and reservations of rights.
_RESTRICTION_RULES = r"""
proprietary        proprietary           (?:proprietary and confidential|confidential and proprietary)
proprietary        prohibited            unauthori[sz]ed (?:copying|use|reproduction|distribution)<gap> prohibited
proprietary        agreement             end user <license> agreement
proprietary        sold                  is licen[cs]ed not sold
proprietary        secrets               contains<gap> trade secrets of
no-redistribution  reproduced            no part of this<gap> may be reproduced
no-redistribution  redistributed         may not be<gap> redistributed
no-redistribution  reproduced,copied     (?:may|must|shall) not be (?:reproduced|copied)<gap> without<gap> (?:permission|consent)
no-redistribution  nachdruck             nachdruck<gap> (?:verboten|nur mit<gap> genehmigung)
no-redistribution  interdite             reproduction<gap> interdite
no-redistribution  prohibida             prohibida (?:la|su) reproducción
non-commercial     only                  for (?:personal (?:and )?)?<nc> (?:use|purposes) only
non-commercial     commercial            (?:not for commercial use|commercial use is (?:strictly )?(?:prohibited|forbidden))
research-only      only                  for (?:academic|research|educational) (?:use|purposes) only
no-model-training  train,training        (?:may|must|shall) not be used (?:to train|for training)<gap> (?:ai|models?|intelligence)
no-model-training  mining                text and data mining<gap> (?:reserved|prohibited)
no-model-training  mining                including (?:those|rights) for text and data mining
reserved           vorbehalten           alle rechte vorbehalten
reserved           droits                tous droits r[éeÉ]serv[éeÉ]s
reserved           reservados            todos (?:los derechos|os direitos) reservados
reserved           riservati             tutti i diritti (?:sono )?riservati
reserved           voorbehouden          alle rechten voorbehouden
reserved           wszelkie              wszelkie prawa zastrzeżone
reserved           reserved              all rights are reserved
creative-commons   reserved              some rights reserved
creative-commons   commons               <under> <cc>
"""

# Generic phrases that suggest a licence family without identifying the exact terms.
BASE_RULES = _parse_rules(
    0.4,
    """
    cc-by     cc        cc by
    gpl       license   general public license
    reserved  reserved  all rights reserved
    """,
)

RULES = (
    *_parse_rules(1.0, _TAG_RULES),
    *_parse_rules(0.95, _LICENSE_TEXT_RULES),
    *_parse_rules(0.9, _URL_RULES),
    *_parse_rules(0.85, _VERSIONED_NAME_RULES),
    *_parse_rules(0.7, _NAME_RULES),
    *_parse_rules(0.5, _RESTRICTION_RULES),
    *BASE_RULES,
)
