"""Signature rules of the license scan, written by hand.

One rule a line: label, priority from 1 to 9, the keyword a text must hold for the pattern to be
tried, and the pattern over lower-case words with single spaces between them.
"""

RULES = r"""
mit | 9 | mit | (?:under |the )*mit licen[cs]e
mit | 9 | charge | permission is hereby granted free of charge to any person obtaining a copy of this software
mit | 9 | merchantability | the software is provided as is without warranty of any kind .{0,80}merchantability fitness for a particular purpose and noninfringement
mit | 8 | mit | spdx license identifier mit
mit-0 | 9 | attribution | mit no attribution
mit-0 | 9 | mit | mit 0
x11 | 9 | x11 | x11 licen[cs]e
x11 | 8 | consortium | except as contained in this notice the name of the x consortium
expat | 8 | expat | expat licen[cs]e
apache-2.0 | 9 | apache | (?:licensed under the )?apache licen[cs]e (?:version )?2(?: 0)?
apache-2.0 | 9 | apache | apache 2(?: 0)?(?: licen[cs]e)?
apache-2.0 | 9 | apache | www apache org licenses license 2 0
apache-2.0 | 9 | apache | asl 2 0 apache
apache-1.1 | 9 | apache | apache (?:software )?licen[cs]e (?:version )?1 1
apache-1.0 | 9 | apache | apache (?:software )?licen[cs]e (?:version )?1 0
apache | 5 | apache | (?:the )?apache (?:software )?licen[cs]e
apache | 5 | apache | licensed to the apache software foundation asf under one or more contributor license agreements
bsd-2-clause | 9 | clause | (?:bsd 2 clause|2 clause bsd|two clause bsd)(?: licen[cs]e)?
bsd-2-clause | 8 | simplified | simplified bsd licen[cs]e
bsd-2-clause | 8 | freebsd | freebsd licen[cs]e
bsd-3-clause | 9 | clause | (?:bsd 3 clause|3 clause bsd|three clause bsd)(?: licen[cs]e)?
bsd-3-clause | 9 | endorse | neither the name of .{1,80} may be used to endorse or promote products derived from this software
bsd-3-clause | 8 | bsd | (?:new|modified|revised) bsd licen[cs]e
bsd-4-clause | 9 | advertising | all advertising materials mentioning features or use of this software must display
bsd-4-clause | 9 | clause | (?:bsd 4 clause|4 clause bsd)(?: licen[cs]e)?
bsd-4-clause | 8 | bsd | original bsd licen[cs]e
0bsd | 9 | 0bsd | 0bsd
0bsd | 9 | clause | (?:zero|free public|0) clause bsd
bsd | 5 | redistribution | redistribution and use in source and binary forms with or without modification are permitted
bsd | 5 | bsd | (?:the |a )?bsd (?:style )?licen[cs]e
isc | 9 | isc | isc licen[cs]e
isc | 9 | copy | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
ntp | 8 | ntp | ntp licen[cs]e
gpl-3.0 | 9 | gnu | gnu general public licen[cs]e (?:as published by the free software foundation )?(?:either )?(?:version|v) ?3(?: 0)?
gpl-3.0 | 9 | gpl | gpl (?:version |v )?3(?: 0)?(?: only| or later)?
gpl-3.0 | 9 | gpl3 | gpl3(?: 0)?(?: only| or later)?
gpl-3.0 | 9 | gplv | gplv 3(?: 0)?(?: only| or later)?
gpl-3.0 | 9 | gplversion | gplversion 3(?: 0)?(?: only| or later)?
gpl-3.0 | 9 | gplv3 | gplv3
gpl-2.0 | 9 | gnu | gnu general public licen[cs]e (?:as published by the free software foundation )?(?:either )?(?:version|v) ?2(?: 0)?
gpl-2.0 | 9 | gpl | gpl (?:version |v )?2(?: 0)?(?: only| or later)?
gpl-2.0 | 9 | gpl2 | gpl2(?: 0)?(?: only| or later)?
gpl-2.0 | 9 | gplv | gplv 2(?: 0)?(?: only| or later)?
gpl-2.0 | 9 | gplversion | gplversion 2(?: 0)?(?: only| or later)?
gpl-2.0 | 9 | gplv2 | gplv2
gpl-1.0 | 9 | gnu | gnu general public licen[cs]e (?:version|v) ?1(?: 0)?
gpl | 5 | gnu | gnu general public licen[cs]e
gpl | 5 | gpl | (?:gnu )?gpl(?: licen[cs]e| licensed)?
gpl-classpath | 9 | classpath | (?:with )?(?:the )?classpath exception
lgpl-3.0 | 9 | lesser | (?:gnu )?lesser general public licen[cs]e (?:version|v) ?3(?: 0)?
lgpl-3.0 | 9 | lgpl | lgpl (?:version |v )?3(?: 0)?
lgpl-3.0 | 9 | lgpl3 | lgpl3(?: 0)?
lgpl-3.0 | 9 | lgplv | lgplv 3(?: 0)?
lgpl-3.0 | 9 | lgplversion | lgplversion 3(?: 0)?
lgpl-3.0 | 9 | lgplv3 | lgplv3
lgpl-2.1 | 9 | lesser | (?:gnu )?lesser general public licen[cs]e (?:version|v) ?2 1
lgpl-2.1 | 9 | lgpl | lgpl (?:version |v )?2 1
lgpl-2.1 | 9 | lgpl2 | lgpl2 1
lgpl-2.1 | 9 | lgplv | lgplv 2 1
lgpl-2.1 | 9 | lgplversion | lgplversion 2 1
lgpl-2.0 | 9 | library | (?:gnu )?library general public licen[cs]e(?: (?:version|v) ?2(?: 0)?)?
lgpl | 6 | lesser | (?:gnu )?lesser general public licen[cs]e
lgpl | 6 | lgpl | (?:gnu )?lgpl
agpl-3.0 | 9 | affero | (?:gnu )?affero general public licen[cs]e (?:version|v) ?3(?: 0)?
agpl-3.0 | 9 | agpl | agpl (?:version |v )?3(?: 0)?
agpl-3.0 | 9 | agpl3 | agpl3(?: 0)?
agpl-3.0 | 9 | agplv | agplv 3(?: 0)?
agpl-3.0 | 9 | agplversion | agplversion 3(?: 0)?
agpl-3.0 | 9 | agplv3 | agplv3
agpl | 6 | affero | (?:gnu )?affero general public licen[cs]e
agpl | 6 | agpl | (?:gnu )?agpl
gfdl-1.3 | 9 | documentation | (?:gnu )?free documentation licen[cs]e (?:version|v) ?1 3
gfdl-1.2 | 9 | documentation | (?:gnu )?free documentation licen[cs]e (?:version|v) ?1 2
gfdl-1.1 | 9 | documentation | (?:gnu )?free documentation licen[cs]e (?:version|v) ?1 1
gfdl | 6 | documentation | (?:gnu )?free documentation licen[cs]e
gfdl | 6 | gfdl | gfdl
mpl-2.0 | 9 | mozilla | mozilla public licen[cs]e (?:version |v )?2(?: 0)?
mpl-2.0 | 9 | mpl | mpl (?:version |v )?2(?: 0)?
mpl-1.1 | 9 | mozilla | mozilla public licen[cs]e (?:version |v )?1 1
mpl-1.0 | 9 | mozilla | mozilla public licen[cs]e (?:version |v )?1 0
mpl | 6 | mozilla | mozilla public licen[cs]e
epl-2.0 | 9 | eclipse | eclipse public licen[cs]e (?:version |v )?2(?: 0)?
epl-1.0 | 9 | eclipse | eclipse public licen[cs]e (?:version |v )?1(?: 0)?
epl | 6 | eclipse | eclipse public licen[cs]e
edl-1.0 | 9 | eclipse | eclipse distribution licen[cs]e(?: (?:version |v )?1(?: 0)?)?
eupl-1.2 | 9 | european | european union public licen[cs]e (?:version |v )?1 2
eupl-1.1 | 9 | european | european union public licen[cs]e (?:version |v )?1 1
eupl | 6 | european | european union public licen[cs]e
eupl | 6 | eupl | eupl
cddl-1.1 | 9 | cddl | cddl (?:version |v )?1 1
cddl-1.0 | 9 | cddl | cddl (?:version |v )?1 0
cddl-1.0 | 9 | development | common development and distribution licen[cs]e (?:version |v )?1 0
cddl | 6 | development | common development and distribution licen[cs]e
cddl | 6 | cddl | cddl
cpl-1.0 | 9 | common | common public licen[cs]e(?: (?:version |v )?1 0)?
ipl-1.0 | 9 | ibm | ibm public licen[cs]e(?: (?:version |v )?1 0)?
artistic-2.0 | 9 | artistic | artistic licen[cs]e (?:version |v )?2(?: 0)?
artistic-1.0 | 9 | artistic | artistic licen[cs]e (?:version |v )?1(?: 0)?
artistic | 6 | artistic | (?:the )?artistic licen[cs]e
perl | 8 | perl | same terms as perl itself
python-2.0 | 9 | python | python software foundation licen[cs]e(?: (?:version |v )?2(?: 0)?)?
python-2.0 | 8 | psf | psf licen[cs]e(?: agreement)?
ruby | 8 | ruby | ruby (?:s )?licen[cs]e
php-3.01 | 9 | php | php licen[cs]e (?:version |v )?3 01
php | 6 | php | php licen[cs]e
zlib | 9 | zlib | zlib(?: libpng)? licen[cs]e
zlib | 9 | misrepresented | the origin of this software must not be misrepresented
libpng | 8 | libpng | libpng licen[cs]e
ijg | 8 | jpeg | independent jpeg group s? ?licen[cs]e
ijg | 8 | jpeg | based in part on the work of the independent jpeg group
bsl-1.0 | 9 | boost | boost software licen[cs]e(?: (?:version |v )?1 0)?
openssl | 9 | openssl | openssl licen[cs]e
openssl | 9 | openssl | this product includes software developed by the openssl project
ssleay | 8 | ssleay | original ssleay licen[cs]e
curl | 8 | curl | curl licen[cs]e
unlicense | 9 | unlicense | (?:the )?unlicense
unlicense | 9 | unencumbered | this is free and unencumbered software released into the public domain
unlicense | 9 | unencumbered | free and unencumbered software released into the public domain
wtfpl | 9 | wtfpl | wtfpl
wtfpl | 9 | want | do what the .{1,8} you want to public licen[cs]e
beerware | 9 | beer | beer ware licen[cs]e
beerware | 9 | beerware | beerware licen[cs]e
beerware | 9 | beerware | beerware
postgresql | 9 | postgresql | postgresql licen[cs]e
ofl-1.1 | 9 | font | (?:sil )?open font licen[cs]e(?: (?:version |v )?1 1)?
ofl-1.0 | 9 | font | (?:sil )?open font licen[cs]e (?:version |v )?1 0
ofl | 7 | ofl | (?:sil )?ofl
afl-3.0 | 9 | academic | academic free licen[cs]e(?: (?:version |v )?3(?: 0)?)?
osl-3.0 | 9 | osl | osl (?:version |v )?3 0
osl-3.0 | 8 | open | open software licen[cs]e(?: (?:version |v )?3 0)?
ecl-2.0 | 9 | educational | educational community licen[cs]e(?: (?:version |v )?2 0)?
ms-pl | 9 | microsoft | microsoft public licen[cs]e
ms-rl | 9 | microsoft | microsoft reciprocal licen[cs]e
ncsa | 9 | ncsa | (?:university of illinois )?ncsa (?:open source )?licen[cs]e
upl-1.0 | 9 | universal | universal permissive licen[cs]e(?: (?:version |v )?1 0)?
blueoak-1.0.0 | 9 | oak | blue oak model licen[cs]e(?: 1 0 0)?
mulan-2.0 | 9 | mulan | mulan psl v2
mulan-2.0 | 9 | mulan | mulan permissive software licen[cs]e(?: (?:version |v )?2)?
w3c | 9 | w3c | w3c software (?:notice and |and document )?licen[cs]e
unicode | 9 | unicode | unicode (?:inc )?licen[cs]e(?: agreement)?
icu | 8 | icu | icu licen[cs]e
vim | 8 | vim | vim licen[cs]e
tcl | 8 | tcl | tcl tk licen[cs]e
sleepycat | 8 | sleepycat | sleepycat licen[cs]e
qpl-1.0 | 8 | q | q public licen[cs]e(?: (?:version |v )?1 0)?
lppl-1.3c | 9 | latex | latex project public licen[cs]e (?:version |v )?1 3c?
lppl | 7 | latex | latex project public licen[cs]e
cecill-2.1 | 9 | cecill | cecill (?:version |v )?2 1
cecill-b | 9 | cecill | cecill b
cecill-c | 9 | cecill | cecill c
cecill | 6 | cecill | cecill(?: licen[cs]e)?
sspl-1.0 | 9 | server | server side public licen[cs]e(?: (?:version |v )?1)?
sspl-1.0 | 9 | sspl | sspl
busl-1.1 | 9 | business | business source licen[cs]e(?: (?:version |v )?1 1)?
elastic-2.0 | 9 | elastic | elastic licen[cs]e(?: (?:version |v )?2 0)?
commons-clause | 9 | commons | commons clause(?: licen[cs]e)?
confluent | 8 | confluent | confluent community licen[cs]e
polyform | 8 | polyform | polyform (?:noncommercial|small business|shield|strict|perimeter) licen[cs]e
hippocratic | 8 | hippocratic | hippocratic licen[cs]e
json | 8 | evil | the software shall be used for good not evil
cc0-1.0 | 9 | cc0 | cc0(?: 1 0)?(?: universal)?
cc0-1.0 | 9 | zero | creative commons zero(?: v?1 0)?(?: universal)?
cc-by-nc-nd-4.0 | 9 | cc | cc by nc nd 4 0
cc-by-nc-nd-3.0 | 9 | cc | cc by nc nd 3 0
cc-by-nc-nd | 8 | cc | cc by nc nd
cc-by-nc-nd | 8 | attribution | (?:creative commons )?attribution non ?commercial no ?derivatives(?: [1-4] 0)?(?: international)?
cc-by-nc-sa-4.0 | 9 | cc | cc by nc sa 4 0
cc-by-nc-sa-3.0 | 9 | cc | cc by nc sa 3 0
cc-by-nc-sa | 8 | cc | cc by nc sa
cc-by-nc-sa | 8 | noncommercial | (?:creative commons )?attribution noncommercial share ?alike(?: [1-4] 0)?(?: international)?
cc-by-nc-4.0 | 9 | cc | cc by nc 4 0
cc-by-nc-3.0 | 9 | cc | cc by nc 3 0
cc-by-nc-2.0 | 9 | cc | cc by nc 2 0
cc-by-nc | 8 | cc | cc by nc
cc-by-nc | 7 | noncommercial | (?:creative commons )?attribution noncommercial(?: [1-4] 0)?(?: international)?
cc-by-nd-4.0 | 9 | cc | cc by nd 4 0
cc-by-nd-3.0 | 9 | cc | cc by nd 3 0
cc-by-nd | 8 | cc | cc by nd
cc-by-nd | 7 | noderivatives | (?:creative commons )?attribution noderivatives(?: [1-4] 0)?(?: international)?
cc-by-sa-4.0 | 9 | cc | cc by sa 4 0
cc-by-sa-3.0 | 9 | cc | cc by sa 3 0
cc-by-sa-2.5 | 9 | cc | cc by sa 2 5
cc-by-sa-2.0 | 9 | cc | cc by sa 2 0
cc-by-sa | 8 | cc | cc by sa
cc-by-sa | 7 | sharealike | (?:creative commons )?attribution sharealike(?: [1-4] [05])?(?: international)?
cc-by-4.0 | 9 | cc | cc by 4 0
cc-by-3.0 | 9 | cc | cc by 3 0
cc-by-2.5 | 9 | cc | cc by 2 5
cc-by-2.0 | 9 | cc | cc by 2 0
cc-by-4.0 | 8 | attribution | creative commons attribution 4 0(?: international)?(?: licen[cs]e)?
cc-by-3.0 | 8 | attribution | creative commons attribution 3 0(?: unported)?(?: licen[cs]e)?
cc-by | 6 | attribution | creative commons attribution(?: licen[cs]e)?
cc-sampling | 8 | sampling | creative commons sampling(?: plus)?(?: 1 0)?
cc | 4 | commons | creative commons(?: licen[cs]e)?
cc | 4 | creativecommons | creativecommons org licenses(?: [a-z]{2}){0,3}(?: [1-4] [05])?
odbl-1.0 | 9 | database | open (?:data commons open )?database licen[cs]e(?: (?:version |v )?1 0)?
odbl-1.0 | 9 | odbl | odbl
odc-by-1.0 | 9 | commons | open data commons attribution licen[cs]e(?: (?:version |v )?1 0)?
odc-by-1.0 | 9 | odc | odc by(?: 1 0)?
pddl-1.0 | 9 | dedication | (?:open data commons )?public domain dedication and licen[cs]e
cdla-permissive | 9 | cdla | cdla permissive(?: [12] 0)?
cdla-sharing | 9 | cdla | cdla sharing(?: 1 0)?
ogl-uk-3.0 | 9 | government | open government licen[cs]e(?: (?:version |v )?3 0)?
etalab-2.0 | 9 | ouverte | licence ouverte(?: open licence)?(?: (?:version |v )?2 0)?
dl-de | 9 | datenlizenz | datenlizenz deutschland(?: namensnennung| zero)?(?: (?:version )?2 0)?
openrail | 9 | openrail | (?:creativeml |bigscience |bigcode )?openrail(?: m)?(?: licen[cs]e)?
rail | 7 | responsible | responsible ai licen[cs]e
public-domain | 7 | domain | (?:released |placed |dedicated )?(?:in|into|to) the public domain
public-domain | 6 | domain | (?:is|are) (?:in the )?public domain
public-domain | 6 | gemeinfrei | gemeinfrei
public-domain | 6 | dominio | dominio público
public-domain | 6 | domaine | domaine public
proprietary | 8 | proprietary | (?:this (?:software|document|material|work) is )?proprietary and confidential
proprietary | 7 | confidential | confidential and proprietary
proprietary | 7 | unauthorized | unauthorized (?:copying|reproduction|use|distribution)(?: or [a-z]+)? (?:of this [a-z]+ )?(?:via any medium )?is (?:strictly )?prohibited
proprietary | 7 | reproduced | no part of this (?:publication|book|document|work|site) may be reproduced
proprietary | 7 | permission | (?:used|reprinted|reproduced) (?:with|by) permission
proprietary | 6 | permission | without (?:the )?(?:prior |express )*(?:written )?permission (?:of|from)
reserved | 5 | reserved | (?:all )?rights reserved
reserved | 5 | reservados | todos los derechos reservados
reserved | 5 | vorbehalten | alle rechte vorbehalten
reserved | 5 | réservés | tous droits réservés
reserved | 5 | reservados | todos os direitos reservados
reserved | 5 | riservati | tutti i diritti riservati
some-reserved | 6 | reserved | some rights reserved
no-reserved | 6 | reserved | no rights reserved
copyright | 2 | copyright | copyright (?:c )?(?:[12][0-9]{3} )+
copyright | 2 | copyright | copyright notice
copyright | 2 | copyrighted | copyrighted (?:material|work|by)
terms-of-use | 4 | terms | subject to (?:the |our )?terms (?:of (?:use|service)|and conditions)
editorial-only | 6 | editorial | (?:for )?editorial use only
personal-use | 6 | personal | (?:for )?personal(?: and)?(?: non ?commercial)? use only
noncommercial | 6 | commercial | (?:for |free for )?non commercial (?:use|purposes)(?: only)?
noncommercial | 6 | noncommercial | (?:for |free for )?noncommercial (?:use|purposes)(?: only)?
research-only | 6 | research | (?:for )?research (?:use|purposes) only
educational-only | 6 | educational | (?:for )?educational (?:use|purposes) only
as-is | 1 | warranty | without (?:any )?warranty of any kind
as-is | 1 | warranties | without warranties or conditions of any kind
spdx | 3 | spdx | spdx license identifier
license-file | 3 | license | (?:see|refer to) (?:the )?(?:accompanying )?license (?:file|txt|md)
license-file | 3 | copying | (?:see|refer to) (?:the )?(?:file )?copying
"""
