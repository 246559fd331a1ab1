-- What `wire_hex(fields)` stands for in the other statements: the encoding of a list of texts, in hex.
array_to_string(
    [array_to_string([printf('%02X', (2 * strlen(text) >> shift) % 128 + if(2 * strlen(text) >> shift >= 128, 128, 0))
                      FOR shift IN [0, 7, 14, 21, 28] IF shift = 0 OR 2 * strlen(text) >> shift > 0], '')
     || hex(encode(text))
     FOR text IN fields], '')
