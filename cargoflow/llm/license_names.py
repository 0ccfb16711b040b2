"""How licenses are named in notices and file headers, by SPDX identifier."""

from __future__ import annotations

#: Licenses with versions: SPDX identifier without its version, versions, and names. The last name is the short one.
VERSIONED = (
    ("Apache", ("1.0", "1.1", "2.0"), ("apache license", "apache software license", "apache public license", "asl", "apache")),
    ("GPL", ("1.0", "2.0", "3.0"), ("gnu general public license", "general public license", "gnu public license", "gnu gpl", "gpl")),
    ("LGPL", ("2.0", "2.1", "3.0"), (
        "gnu lesser general public license", "gnu library general public license", "lesser general public license",
        "gnu lesser public license", "gnu lesser gpl", "gnu lgpl", "lesser gpl", "lgpl")),
    ("AGPL", ("1.0", "3.0"), (
        "gnu affero general public license", "affero general public license", "gnu affero gpl", "gnu agpl", "affero gpl", "agpl")),
    ("GFDL", ("1.1", "1.2", "1.3"), ("gnu free documentation license", "free documentation license", "gnu fdl", "gfdl")),
    ("MPL", ("1.0", "1.1", "2.0"), ("mozilla public license", "mpl")),
    ("EPL", ("1.0", "2.0"), ("eclipse public license", "epl")),
    ("EUPL", ("1.0", "1.1", "1.2"), ("european union public license", "eupl")),
    ("CDDL", ("1.0", "1.1"), ("common development and distribution license", "cddl")),
    ("CPL", ("1.0",), ("common public license", "cpl")),
    ("BSL", ("1.0",), ("boost software license", "boost license", "boost", "bsl")),
    ("BUSL", ("1.1",), ("business source license", "bsl", "busl")),
    ("SSPL", ("1.0",), ("server side public license", "sspl")),
    ("OFL", ("1.0", "1.1"), ("sil open font license", "open font license", "sil ofl", "ofl")),
    ("OSL", ("1.0", "2.0", "2.1", "3.0"), ("open software license", "osl")),
    ("AFL", ("1.1", "1.2", "2.0", "2.1", "3.0"), ("academic free license", "afl")),
    ("ECL", ("1.0", "2.0"), ("educational community license", "ecl")),
    ("Artistic", ("1.0", "2.0"), ("artistic license", "artistic")),
    ("ODbL", ("1.0",), ("open database license", "open data commons open database license", "odbl")),
    ("ODC-By", ("1.0",), ("open data commons attribution license", "odc by")),
    ("ZPL", ("2.0", "2.1"), ("zope public license", "zpl")),
    ("PSF", ("2.0",), ("python software foundation license", "psf license", "psf")),
    ("CC0", ("1.0",), ("creative commons zero", "creative commons cc0", "cc zero", "cc0 universal", "cc0")),
    *((f"CC-{short.upper().replace(' ', '-')}", ("1.0", "2.0", "2.5", "3.0", "4.0"), (
        f"creative commons {full}", f"creative commons {full.replace('noncommercial', 'non commercial')}",
        f"creative commons {full.replace('sharealike', 'share alike')}",
        f"creative commons {full.replace('noderivatives', 'noderivs')}", f"creative commons {full.replace('noderivatives', 'no derivatives')}",
        f"creative commons {short}", f"creative commons cc {short}", f"cc {short}"))
      for short, full in (
          ("by", "attribution"), ("by sa", "attribution sharealike"), ("by nd", "attribution noderivatives"),
          ("by nc", "attribution noncommercial"), ("by nc sa", "attribution noncommercial sharealike"),
          ("by nc nd", "attribution noncommercial noderivatives"))),
)
#: Licenses without versions, or with one that is usually left out.
PLAIN = {
    "MIT": ("mit license", "mit x11 license", "expat license", "mit expat license", "mit"),
    "MIT-0": ("mit no attribution license", "mit no attribution", "mit 0"),
    "X11": ("x11 license",),
    "ISC": ("isc license", "internet systems consortium license", "isc"),
    "0BSD": ("bsd zero clause license", "zero clause bsd license", "0 clause bsd license", "0bsd"),
    "BSD-2-Clause": ("bsd 2 clause", "2 clause bsd", "two clause bsd", "bsd two clause", "simplified bsd", "freebsd license"),
    "BSD-3-Clause": (
        "bsd 3 clause", "3 clause bsd", "three clause bsd", "bsd three clause", "new bsd", "modified bsd", "revised bsd",
        "bsd style license that can be found in license file"),
    "BSD-4-Clause": ("bsd 4 clause", "4 clause bsd", "four clause bsd", "original bsd"),
    "Zlib": ("zlib license", "zlib libpng license", "zlib"),
    "NCSA": ("university of illinois ncsa open source license", "ncsa open source license", "ncsa"),
    "Unlicense": ("unlicense",),
    "WTFPL": ("do what the fuck you want to public license", "wtfpl"),
    "MS-PL": ("microsoft public license", "ms pl"),
    "MS-RL": ("microsoft reciprocal license", "ms rl"),
    "PostgreSQL": ("postgresql license", "postgresql"),
    "OpenSSL": ("openssl license", "openssl"),
    "Ruby": ("ruby license",),
    "Vim": ("vim license",),
}
#: Names without the version that would tell which license is meant.
UNVERSIONED = {
    "GPL": "GPL-1.0-or-later", "LGPL": "LGPL-2.0-or-later", "AGPL": "AGPL-1.0-or-later",
    "CC0": "CC0-1.0", "BSL": "BSL-1.0", "PSF": "PSF-2.0", "ODbL": "ODbL-1.0", "ODC-By": "ODC-By-1.0", "SSPL": "SSPL-1.0", "BUSL": "BUSL-1.1",
}


def license_names() -> dict[str, list[str]]:
    """Every name of every license, with its version where it has one."""
    found = {k: list(v) for k, v in PLAIN.items()}
    found["LicenseRef-BSD"] = ["bsd license", "bsd"]
    found["LicenseRef-CC"] = ["creative commons license"]
    for family, versions, names in VERSIONED:
        stems = [*names, f"{names[0]} {names[-1]}"]
        for version in versions:
            forms = found.setdefault(f"{family}-{version}", [])
            for stem in stems:
                forms += [f"{stem} {version}", f"{version} of {stem}", f"{stem} license {version}", f"{stem} international license {version}"]
                if "GPL" in family:
                    published = f"{stem} as published by free software foundation"
                    forms += [f"{published} {version}", f"{published} either {version}", f"{version} of {published}"]
        # A name that two licenses share needs its version.
        found.setdefault(UNVERSIONED.get(family, f"LicenseRef-{family}"), []).extend(s for s in stems if s != "bsl")
    return found
