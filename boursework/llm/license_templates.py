"""Text templates for license detection, as ``(template, label, text)`` tuples."""

# The names of the three most common license families.
NAME_TEMPLATES = (
    ("mit-name", "mit", "MIT License"),
    ("apache-name", "apache", "Apache License"),
    ("gpl-name", "gpl", "General Public License"),
)

# Abbreviations that identify a license on their own.
SHORT_FORM_TEMPLATES = (
    ("cc-by-short", "cc-by", "CC BY 4.0"),
    ("cc-by-sa-short", "cc-by-sa", "CC BY-SA"),
    ("cc-by-nc-short", "cc-by-nc", "CC BY-NC"),
    ("cc-by-nd-short", "cc-by-nd", "CC BY-ND"),
    ("cc0-short", "cc0", "CC0 1.0"),
)

_GNU_NOTICE = """
    is free software: you can redistribute it and/or modify it under the terms of the GNU {0} as
    published by the Free Software Foundation, either version 3 of the License, or (at your option)
    any later version. This program is distributed in the hope that it will be useful, but WITHOUT
    ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR
    PURPOSE. See the GNU {0} for more details."""

_MIT_NOTICE = """
    Permission is hereby granted, free of charge, to any person obtaining a copy of this software
    and associated documentation files (the "Software"), to deal in the Software without
    restriction, including without limitation the rights to use, copy, modify, merge, publish,
    distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
    Software is furnished to do so, subject to the following conditions"""

_APACHE_NOTICE = """
    Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
    in compliance with the License. You may obtain a copy of the License at"""

_BSD_NOTICE = """
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: Redistributions of source code must retain the
    above copyright notice, this list of conditions and the following disclaimer."""

_ISC_NOTICE = """
    Permission to use, copy, modify, and/or distribute this software for any purpose with or without
    fee is hereby granted, provided that the above copyright notice and this permission notice
    appear in all copies."""

_MPL_NOTICE = """
    This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy
    of the MPL was not distributed with this file, You can obtain one at"""

_UNLICENSE_NOTICE = """
    This is free and unencumbered software released into the public domain. Anyone is free to copy,
    modify, publish, use, compile, sell, or distribute this software, either in source code form or
    as a compiled binary, for any purpose, commercial or non-commercial, and by any means."""

# The standard notice or grant of each license.
NOTICE_TEMPLATES = (
    ("mit-notice", "mit", _MIT_NOTICE),
    ("apache-notice", "apache", _APACHE_NOTICE),
    ("gpl-notice", "gpl", _GNU_NOTICE.format("General Public License")),
    ("lgpl-notice", "lgpl", _GNU_NOTICE.format("Lesser General Public License")),
    ("agpl-notice", "agpl", _GNU_NOTICE.format("Affero General Public License")),
    ("bsd-notice", "bsd", _BSD_NOTICE),
    ("isc-notice", "isc", _ISC_NOTICE),
    ("mpl-notice", "mpl", _MPL_NOTICE),
    ("unlicense-notice", "unlicense", _UNLICENSE_NOTICE),
)

STANDARD_TEMPLATES = NAME_TEMPLATES + SHORT_FORM_TEMPLATES + NOTICE_TEMPLATES
