"""Short names of licences: SPDX identifiers, and what texts write after "licensed under"."""

from __future__ import annotations

import re

# SPDX identifiers by label, where it isn't the identifier itself. Those of the GNU licences are matched as names.
FAMILIES = {
    "artistic": "Artistic-1.0 Artistic-1.0-cl8 Artistic-1.0-Perl Artistic-2.0 ClArtistic",
    "boost": "BSL-1.0",
    "cc-by": "CC-BY-1.0 CC-BY-2.0 CC-BY-2.5 CC-BY-3.0 CC-BY-4.0",
    "cc-by-nc": "CC-BY-NC-1.0 CC-BY-NC-2.0 CC-BY-NC-2.5 CC-BY-NC-3.0 CC-BY-NC-4.0",
    "cc-by-nc-nd": "CC-BY-NC-ND-1.0 CC-BY-NC-ND-2.0 CC-BY-NC-ND-2.5 CC-BY-NC-ND-3.0 CC-BY-NC-ND-4.0",
    "cc-by-nc-sa": "CC-BY-NC-SA-1.0 CC-BY-NC-SA-2.0 CC-BY-NC-SA-2.5 CC-BY-NC-SA-3.0 CC-BY-NC-SA-4.0",
    "cc-by-nd": "CC-BY-ND-1.0 CC-BY-ND-2.0 CC-BY-ND-2.5 CC-BY-ND-3.0 CC-BY-ND-4.0",
    "cc-by-sa": "CC-BY-SA-1.0 CC-BY-SA-2.0 CC-BY-SA-2.5 CC-BY-SA-3.0 CC-BY-SA-4.0",
    "cc0": "CC0-1.0",
    "cddl": "CDDL-1.0 CDDL-1.1",
    "cecill": "CECILL-1.0 CECILL-1.1 CECILL-2.0 CECILL-2.1 CECILL-B CECILL-C",
    "epl": "EPL-1.0 EPL-2.0",
    "eupl": "EUPL-1.0 EUPL-1.1 EUPL-1.2",
    "gfdl": "GFDL-1.1 GFDL-1.2 GFDL-1.3",
    "mpl": "MPL-1.0 MPL-1.1 MPL-2.0 MPL-2.0-no-copyleft-exception",
    "odbl": "ODbL-1.0",
    "ofl": "OFL-1.0 OFL-1.0-no-RFN OFL-1.0-RFN OFL-1.1 OFL-1.1-no-RFN OFL-1.1-RFN",
    "python": "PSF-2.0 Python-2.0 Python-2.0.1",
    "w3c": "W3C W3C-19980720 W3C-20150513",
}
IDENTIFIERS = """
    0BSD AAL Abstyles Adobe-2006 Adobe-Glyph ADSL AFL-1.1 AFL-1.2 AFL-2.0 AFL-2.1 AFL-3.0 Afmparse Aladdin AMDPLPA AML
    AMPAS ANTLR-PD Apache-1.0 Apache-1.1 Apache-2.0 APAFML APL-1.0 APSL-1.0 APSL-1.1 APSL-1.2 APSL-2.0 Arphic-1999
    Bahyph Barr Beerware BitTorrent-1.0 BitTorrent-1.1 blessing BlueOak-1.0.0 Borceux BSD-1-Clause BSD-2-Clause
    BSD-2-Clause-Patent BSD-2-Clause-Views BSD-3-Clause BSD-3-Clause-Attribution BSD-3-Clause-Clear BSD-3-Clause-LBNL
    BSD-3-Clause-Modification BSD-3-Clause-No-Nuclear-License BSD-3-Clause-Open-MPI BSD-4-Clause BSD-4-Clause-UC
    BSD-Protection BSD-Source-Code BUSL-1.1 bzip2-1.0.6 C-UDA-1.0 CAL-1.0 Caldera CATOSL-1.1 CC-PDDC CDL-1.0
    CDLA-Permissive-1.0 CDLA-Permissive-2.0 CDLA-Sharing-1.0 CERN-OHL-1.1 CERN-OHL-1.2 CERN-OHL-P-2.0 CERN-OHL-S-2.0
    CERN-OHL-W-2.0 CNRI-Jython CNRI-Python COIL-1.0 Condor-1.1 CPAL-1.0 CPL-1.0 CPOL-1.02 Crossword CrystalStacker
    CUA-OPL-1.0 Cube curl D-FSL-1.0 diffmark DOC Dotseqn DRL-1.0 DSDP dvipdfm ECL-1.0 ECL-2.0 EFL-1.0 EFL-2.0 eGenix
    Elastic-2.0 Entessa EPICS ErlPL-1.1 EUDatagrid Eurosym Fair Frameworx-1.0 FreeImage FSFAP FSFUL FSFULLR FTL Giftware
    GL2PS Glide Glulxe gnuplot gSOAP-1.3b HaskellReport Hippocratic-2.1 HPND HPND-sell-variant IBM-pibs ICU IJG
    ImageMagick iMatix Imlib2 Info-ZIP Intel Intel-ACPI Interbase-1.0 IPA IPL-1.0 ISC JasPer-2.0 JPNIC JSON LAL-1.2
    LAL-1.3 Latex2e Leptonica Libpng libpng-2.0 libselinux-1.0 libtiff LiLiQ-P-1.1 LiLiQ-R-1.1 LiLiQ-Rplus-1.1
    Linux-OpenIB LPL-1.0 LPL-1.02 LPPL-1.0 LPPL-1.1 LPPL-1.2 LPPL-1.3a LPPL-1.3c MakeIndex MirOS MIT MIT-0
    MIT-advertising MIT-CMU MIT-enna MIT-feh MIT-Modern-Variant MIT-open-group MITNFA Motosoto mpich2 MS-PL MS-RL MTLL
    MulanPSL-1.0 MulanPSL-2.0 Multics Mup NAIST-2003 NASA-1.3 Naumen NBPL-1.0 NCSA Net-SNMP NetCDF Newsletr NGPL NLOD-1.0
    NLOD-2.0 NLPL Nokia NOSL Noweb NPL-1.0 NPL-1.1 NPOSL-3.0 NRL NTP NTP-0 OCCT-PL OCLC-2.0 ODC-By-1.0 OGC-1.0
    OGL-Canada-2.0 OGL-UK-1.0 OGL-UK-2.0 OGL-UK-3.0 OGTSL OLDAP-1.1 OLDAP-1.2 OLDAP-1.3 OLDAP-1.4 OLDAP-2.0 OLDAP-2.1
    OLDAP-2.2 OLDAP-2.3 OLDAP-2.4 OLDAP-2.5 OLDAP-2.6 OLDAP-2.7 OLDAP-2.8 OML OpenSSL OPL-1.0 OPUBL-1.0 OSET-PL-2.1
    OSL-1.0 OSL-1.1 OSL-2.0 OSL-2.1 OSL-3.0 Parity-6.0.0 Parity-7.0.0 PDDL-1.0 PHP-3.0 PHP-3.01 Plexus
    PolyForm-Noncommercial-1.0.0 PolyForm-Small-Business-1.0.0 PostgreSQL psfrag psutils Qhull QPL-1.0 Rdisc RHeCos-1.1
    RPL-1.1 RPL-1.5 RPSL-1.0 RSA-MD RSCPL Ruby SAX-PD Saxpath SCEA Sendmail SGI-B-1.0 SGI-B-1.1 SGI-B-2.0 SHL-0.5
    SHL-0.51 SimPL-2.0 SISSL SISSL-1.2 Sleepycat SMLNJ SMPPL SNIA Spencer-86 Spencer-94 Spencer-99 SPL-1.0 SSPL-1.0
    SugarCRM-1.1.3 SWL TAPR-OHL-1.0 TCL TCP-wrappers TMate TORQUE-1.1 TOSL TU-Berlin-1.0 TU-Berlin-2.0 UCL-1.0
    Unicode-3.0 Unicode-DFS-2015 Unicode-DFS-2016 Unicode-TOU Unlicense UPL-1.0 Vim VOSTROM VSL-1.0 Watcom-1.0 Wsuipa
    WTFPL X11 Xerox XFree86-1.1 xinetd Xnet xpp XSkat YPL-1.0 YPL-1.1 Zed Zend-2.0 Zimbra-1.3 Zimbra-1.4 Zlib
    zlib-acknowledgement ZPL-1.1 ZPL-2.0 ZPL-2.1
"""
# Label, first word, and the rest of short names that stand for a licence only after "licensed under" or the like.
VERSION = r"( ?v?\d( \d)?)?"
SHORT_NAMES = [
    ("apache", "apache", r"( (software )?licen[sc]e)?"),
    ("artistic", "artistic", VERSION),
    ("boost", "boost", VERSION),
    ("bsd", "bsd", ""),
    ("bsd-2-clause", "freebsd", ""),
    ("cpl-1.0", "cpl", VERSION),
    ("epl", "epl", VERSION),
    ("gfdl", "gfdl", VERSION),
    ("isc", "isc", ""),
    ("mit", "expat", ""),
    ("mit", "mit", ""),
    ("ms-pl", "ms pl", ""),
    ("ncsa", "ncsa", ""),
    ("odbl", "odbl", VERSION),
    ("ofl", "ofl", VERSION),
    ("ofl", "sil ofl", VERSION),
    ("openssl", "openssl", ""),
    ("postgresql", "postgresql", ""),
    ("python", "psf", VERSION),
    ("w3c", "w3c", ""),
    ("zlib", "zlib", ""),
]


def identifier_labels() -> dict[str, str]:
    """The label of each SPDX identifier."""
    return {i: i.lower() for i in IDENTIFIERS.split()} | {i: label for label, ids in FAMILIES.items() for i in ids.split()}


def in_words(name: str) -> str:
    """A name in lower case with single spaces between its words."""
    return re.sub(r"[^a-z0-9]+", " ", name.lower()).strip()
