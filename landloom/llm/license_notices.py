"""Standard notices of common public licenses, used as the default templates for license scans."""

# Creative Commons license terms, mapped from abbreviation to full name.
_CC_TERMS = {
    "BY": "Attribution",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-SA": "Attribution-ShareAlike",
}

# GNU license names, mapped to their title followed by the accepted version strings.
_GNU_LICENSES = {
    "AGPL-3.0": ("Affero General", "3", "3.0"),
    "GPL-2.0": ("General", "2", "2.0"),
    "GPL-3.0": ("General", "3", "3.0"),
    "LGPL-2.1": ("Lesser General", "2.1"),
    "LGPL-3.0": ("Lesser General", "3", "3.0"),
}

# The two clauses common to all BSD licenses, and the non-endorsement clause that most add.
_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without
    modification, are permitted provided that the following conditions are met: Redistributions of
    source code must retain the above copyright notice, this list of conditions and the following
    disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list
    of conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""
_NO_ENDORSEMENT_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors may
    be used to {endorse or promote products} derived from this software without specific prior
    written permission."""

# (license name, template) pairs. A template is a short statement or the standard license header.
# Braces mark the required phrases that distinguish a license from similar ones.
NOTICES = (
    ("All-Rights-Reserved", "All rights reserved."),
    *(
        (
            f"Apache-{version}",
            f"Licensed under the {{Apache License, Version {version}}}.",
        )
        for version in ("1.0", "1.1", "2.0")
    ),
    ("Apache-2.0", "Licensed under the {Apache License 2.0}."),
    (
        "Apache-2.0",
        """Licensed under the {Apache License, Version 2.0} (the "License"); you may not use this
        file except in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to
        in writing, software distributed under the License is distributed on an "AS IS" BASIS,
        WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License
        for the specific language governing permissions and limitations under the License.""",
    ),
    ("BSD", _BSD_CONDITIONS),
    ("BSD-3-Clause", f"{_BSD_CONDITIONS} {_NO_ENDORSEMENT_CLAUSE}"),
    *(
        (f"CC-{terms}-{version}", template)
        for terms, full_name in _CC_TERMS.items()
        for version, scope in (("3.0", "Unported"), ("4.0", "International"))
        for template in (
            f"Licensed under {{CC {terms} {version}}}.",
            f"Creative Commons {{{full_name} {version}}} {scope} License",
        )
    ),
    ("CC0-1.0", "{CC0 1.0} Universal Public Domain Dedication"),
    *(
        (name, template)
        for name, (title, *versions) in _GNU_LICENSES.items()
        for version in versions
        for template in (
            f"Licensed under the {{GNU {title} Public License, version {version}}}.",
            f"""This program is free software: you can redistribute it and/or modify it under the
            terms of the {{GNU {title} Public License}} as published by the Free Software
            Foundation, either {{version {version}}} of the License, or (at your option) any later
            version.""",
        )
    ),
    (
        "ISC",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with
        or without fee is hereby granted, provided that the above {copyright notice} and this
        permission notice appear in all copies.""",
    ),
    ("MIT", "Released under the {MIT License}."),
    ("MIT", "Licensed under the {MIT License}."),
    (
        "MIT",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial
        portions of the Software.""",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the {Mozilla Public License, v. 2.0}.",
    ),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
)
