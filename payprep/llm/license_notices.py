"""Licence notices and what must stand in a text that carries one."""

from __future__ import annotations

from typing import NamedTuple


class Notice(NamedTuple):
    label: str
    text: str
    phrases: tuple[str, ...]  # all of these must be found


# Phrases that name a licence by themselves.
NAMES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Opening passages and usual short forms of common licences.
NOTICES = (
    Notice(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the Software), to deal in the Software without restriction",
        ("permission is hereby granted free of charge", "to deal in the software without restriction"),
    ),
    Notice("mit", "Released under the MIT License", ("mit license",)),
    Notice("apache", "Licensed under the Apache License, Version 2.0", ("apache license version 2 0",)),
    Notice(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation",
        ("redistribute it and or modify it", "gnu general public license"),
    ),
    Notice("gpl", "licensed under the GNU General Public License, version 3", ("gnu general public license",)),
    Notice(
        "lgpl",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
        "Public License as published by the Free Software Foundation",
        ("gnu lesser general public license",),
    ),
    Notice(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met",
        ("redistribution and use in source and binary forms", "following conditions are met"),
    ),
    Notice(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
        ("permission to use copy modify and or distribute this software", "with or without fee"),
    ),
    Notice("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", ("mozilla public license",)),
    Notice("cc-by-nc", "Licensed under CC BY-NC 4.0", ("cc by nc 4 0",)),
    Notice("cc-by-sa", "Licensed under CC BY-SA 4.0", ("cc by sa 4 0",)),
    Notice(
        "cc-by",
        "This work is licensed under a Creative Commons Attribution 4.0 International License",
        ("creative commons attribution 4 0 international license",),
    ),
    Notice("unlicense", "This is free and unencumbered software released into the public domain", ("unencumbered software released into the public domain",)),
)
