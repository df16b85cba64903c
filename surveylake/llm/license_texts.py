"""Clauses of licence texts that tell which licence it is without naming it.

Label, keyword, the clause (lower case, words between single spaces, without
punctuation) and how certain it is that the text around it is placed under the licence.
"""

CLAUSES = [
    ("apache-2.0", "each contributor", r"each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable", 0.95),
    ("apache-2.0", "prominent notices", r"cause any modified files to carry prominent notices stating that you changed the files", 0.95),
    ("apache-2.0", "derivative works", r"give any other recipients of the work or derivative works a copy of this license", 0.95),
    ("apache-2.0", "compliance", r"you may not use this file except in compliance with the licen[sc]e", 0.95),
    ("apache-2.0", "as is basis", r"software distributed under the license is distributed on an as is basis", 0.9),
    ("mit", "hereby", r"permission is hereby granted free of charge to any person obtaining a copy", 0.95),
    ("mit", "permission notice", r"copyright notice and this permission notice shall be included in all copies or substantial portions of the software", 0.95),
    ("x11", "except as contained", r"except as contained in this notice the names? of [a-z0-9 ]{1,80} shall not be used in advertising", 0.97),
    ("json", "not evil", r"the software shall be used for good not evil", 0.98),
    ("bsd", "redistribution", r"redistribution and use in source and binary forms with or without modification", 0.9),
    ("bsd", "redistributions", r"redistributions of source code must retain the above copyright notice", 0.9),
    ("bsd", "redistributions", r"redistributions in binary form must reproduce the above copyright notice", 0.9),
    ("bsd-3-clause", "endorse", r"neither the names? of [a-z0-9 ]{1,100} may be used to endorse or promote products derived from this software", 0.95),
    ("bsd-4-clause", "advertising", r"all advertising materials mentioning features or use of this software must display the following acknowledge?ment", 0.97),
    ("isc", "for any purpose", r"permission to use copy modify and or distribute this software for any purpose", 0.9),
    ("hpnd", "documentation for any purpose", r"permission to use copy modify and distribute this software and its documentation for any purpose and without fee is hereby granted", 0.95),
    ("postgresql", "written agreement", r"for any purpose without fee and without a written agreement is hereby granted", 0.95),
    ("w3c", "fee or royalty", r"with or without modification for any purpose and without fee or royalty is hereby granted", 0.95),
    ("zlib", "altered source", r"altered source versions must be plainly marked as such", 0.95),
    ("zlib", "misrepresented", r"the origin of this software must not be misrepresented", 0.95),
    ("zlib", "source distribution", r"this notice may not be removed or altered from any source distribution", 0.95),
    ("boost", "accompanying documentation", r"any person or organization obtaining a copy of the software and accompanying documentation covered by this license", 0.97),
    ("boost", "machine executable", r"solely in the form of machine executable object code generated by a source language processor", 0.97),
    ("unlicense", "unencumbered", r"this is free and unencumbered software released into the public domain", 0.98),
    ("unlicense", "compiled binary", r"anyone is free to copy modify publish use compile sell or distribute this software", 0.98),
    ("unlicense", "heirs", r"for the benefit of the public at large and to the detriment of our heirs and successors", 0.95),
    ("wtfpl", "what the fuck", r"you just do what the fuck you want to", 0.98),
    ("beerware", "beer in return", r"you can buy me a beer in return", 0.97),
    ("gpl", "redistribute", r"you can redistribute it and or modify it under the terms of the gnu general public licen[sc]e", 0.98),
    ("gpl", "should have received", r"you should have received a copy of the gnu general public licen[sc]e", 0.97),
    ("gpl-2.0", "take away", r"the licenses for most software are designed to take away your freedom to share and change it", 0.97),
    ("gpl-2.0", "sublicense", r"you may not copy modify sublicense or distribute the program except as expressly provided under this license", 0.97),
    ("gpl-3.0", "copyleft", r"the gnu general public license is a free copyleft license for software and other kinds of works", 0.97),
    ("gpl-3.0", "convey verbatim", r"you may convey verbatim copies of the program s source code as you receive it", 0.97),
    ("lgpl", "lesser general", r"modify it under the terms of the gnu lesser general public licen[sc]e", 0.98),
    ("lgpl", "uses the library", r"a work that uses the library", 0.9),
    ("lgpl", "lesser general", r"this version of the gnu lesser general public license incorporates the terms and conditions of version 3", 0.98),
    ("agpl", "affero", r"modify it under the terms of the gnu affero general public licen[sc]e", 0.98),
    ("agpl", "remotely", r"prominently offer all users interacting with it remotely through a computer network", 0.98),
    ("sspl", "as a service", r"make the functionality of the program or a modified version available to third parties as a service", 0.97),
    ("mpl", "source code form", r"this source code form is subject to the terms of the mozilla public license", 0.98),
    ("mpl", " mpl ", r"if a copy of the mpl was not distributed with this file", 0.98),
    ("mpl", "covered software", r"all distribution of covered software in source code form", 0.95),
    ("epl", "accompanying materials", r"this program and the accompanying materials are made available under the terms of the eclipse public license", 0.98),
    ("epl", "recipient s acceptance", r"any use reproduction or distribution of the program constitutes recipient s acceptance of this agreement", 0.9),
    ("cddl", "common development", r"subject to the terms of the common development and distribution license", 0.98),
    ("cecill", "cecill", r"this software is governed by the cecill( [bc])? license", 0.98),
    ("eupl", "european union", r"this european union public licen[sc]e", 0.97),
    ("artistic", "package may be copied", r"to state the conditions under which a package may be copied", 0.95),
    ("python", " psf ", r"psf hereby grants licensee a nonexclusive royalty free world wide license", 0.98),
    ("python", " psf ", r"psf is making python available to licensee on an as is basis", 0.98),
    ("openssl", "openssl", r"software developed by the openssl project for use in the openssl toolkit", 0.97),
    ("ms-pl", "patent claim", r"if you bring a patent claim against any contributor over patents that you claim are infringed by the software", 0.95),
    ("ofl", "font software", r"this font software is licensed under the sil open font license", 0.98),
    ("ofl", "font software", r"neither the font software nor any of its individual components in original or modified versions may be sold by itself", 0.97),
    ("ofl", "reserved font", r"no modified version of the font software may use the reserved font names?", 0.97),
    ("cc-by", "appropriate credit", r"you must give appropriate credit provide a link to the license and indicate if changes were made", 0.9),
    ("cc-by-nc", "commercial purposes", r"you may not use the material for commercial purposes", 0.9),
    ("cc-by-nd", "modified material", r"you may not distribute the modified material", 0.9),
    ("cc-by-sa", "your contributions", r"you must distribute your contributions under the same license as the original", 0.9),
    ("cc0", "this deed", r"has dedicated the work to the public domain by waiving all of his or her rights", 0.97),
    ("cc0", "neighboring", r"has waived all copyright and related or neighboring rights", 0.97),
    ("odbl", "database", r"this [a-z0-9 ]{1,60} is made available under the open database license", 0.98),
    ("gfdl", "this document", r"copy distribute and or modify this document under the terms of the gnu free documentation license", 0.98),
    ("gfdl", "invariant sections", r"with no invariant sections no front cover texts and no back cover texts", 0.97),
    ("busl", "non production", r"redistribute and make non production use of the licensed work", 0.97),
    ("elastic-2.0", "managed service", r"you may not provide the software to third parties as a hosted or managed service", 0.97),
    ("commons-clause", "right to sell", r"the license does not grant to you the right to sell the software", 0.97),
    ("proprietary", "confidential", r"(proprietary and confidential|confidential and proprietary)", 0.8),
    ("proprietary", "unauthorized", r"unauthorized (copying|use|distribution|reproduction)( of this [a-z0-9]+)?", 0.8),
    ("proprietary", "reproduced", r"no part of this [a-z0-9]+ may be reproduced", 0.8),
    ("proprietary", "reverse engineer", r"you may not reverse engineer decompile or disassemble", 0.8),
]
