"""Standard licence notices, as their publishers ask to have them quoted.

Each entry has the licence's label, the phrases that must stand in any copy of
the notice, and the notice.  Words are compared in lower case, without
punctuation.
"""

# Licence names whose mention alone decides: phrase and label.
NAMES = [
    ("mit license", "mit"),
    ("apache license", "apache"),
    ("general public license", "gpl"),
]

NOTICES = [
    ("mit", ["permission is hereby granted free of charge", "the software is provided as is"],
     "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
     "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the "
     "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
     "persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and "
     "this permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "
     "\"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED."),
    ("apache", ["licensed under the apache license"],
     "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the "
     "License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("gpl", ["gnu general public license"],
     "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License "
     "as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("apache", ["apache license version 2 0"], "Licensed under the Apache License, Version 2.0."),
    ("gpl", ["gnu general public license"], "This work is licensed under the GNU General Public License, version 3."),
    ("mit", ["mit license"], "Released under the MIT License."),
    ("lgpl", ["gnu lesser general public license"],
     "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public "
     "License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."),
    ("agpl", ["gnu affero general public license"],
     "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public "
     "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("bsd", ["redistribution and use in source and binary forms"],
     "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
     "conditions are met: Redistributions of source code must retain the above copyright notice, this list of conditions and the "
     "following disclaimer."),
    ("isc", ["permission to use copy modify", "provided that the above copyright notice"],
     "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
     "provided that the above copyright notice and this permission notice appear in all copies."),
    ("mpl", ["mozilla public license"],
     "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
     "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("boost", ["boost software license"],
     "Distributed under the Boost Software License, Version 1.0. (See accompanying file LICENSE_1_0.txt or copy at "
     "https://www.boost.org/LICENSE_1_0.txt)"),
    ("unlicense", ["released into the public domain"],
     "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, "
     "compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, "
     "commercial or non-commercial, and by any means."),
    ("cc-by", ["cc by 4 0"], "Licensed under CC BY 4.0."),
    ("cc-by-sa", ["cc by sa 4 0"], "Licensed under CC BY-SA 4.0."),
    ("cc-by-nc", ["cc by nc 4 0"], "Licensed under CC BY-NC 4.0."),
    ("cc-by-nd", ["cc by nd 4 0"], "Licensed under CC BY-ND 4.0."),
    ("cc-by", ["creative commons attribution 4 0 international"],
     "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("cc-by-sa", ["creative commons attribution sharealike 4 0 international"],
     "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("cc-by-nc", ["creative commons attribution noncommercial 4 0 international"],
     "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
]
