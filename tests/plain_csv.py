"""Character-by-character reference parser for the export CSV dialect, used to verify the regexes."""


def find_unescaped_quotes(text):
    positions, backslashes = set(), 0
    for i, character in enumerate(text):
        if character == '"' and backslashes % 2 == 0:
            positions.add(i)
        backslashes = backslashes + 1 if character == "\\" else 0
    return positions


def fields(text):
    quote_positions = find_unescaped_quotes(text)
    if len(quote_positions) % 2:
        return None
    raw_fields, in_quotes = [""], False
    for i, character in enumerate(text):
        in_quotes ^= i in quote_positions
        if character == "," and not in_quotes:
            raw_fields.append("")
        else:
            raw_fields[-1] += character
    return [_value(field) for field in raw_fields]


def records(lines):
    """Parse one file's lines into (record_no, line_no, n_lines, is_closed, fields) tuples."""
    parsed_records, pending_lines = [], []
    for line_no, line in enumerate(lines, start=1):
        pending_lines.append(line.removesuffix("\r"))
        values = fields("\n".join(pending_lines))
        if values is not None or line_no == len(lines):
            if pending_lines != [""]:
                first_line_no = line_no - len(pending_lines) + 1
                parsed_records.append(
                    (
                        len(parsed_records),
                        first_line_no,
                        len(pending_lines),
                        values is not None,
                        values,
                    )
                )
            pending_lines = []
    return parsed_records


def _value(field):
    quote_positions = find_unescaped_quotes(field)
    last_index = len(field) - 1
    if not {0, last_index} <= quote_positions:
        return field
    value, i = "", 1
    while i < last_index:
        is_doubled = {i, i + 1} <= quote_positions and i + 1 < last_index
        is_escaped = field[i : i + 2] == '\\"' and i + 1 not in quote_positions
        i += is_doubled or is_escaped
        value += field[i]
        i += 1
    return value


def is_well_quoted(text):
    quote_positions = find_unescaped_quotes(text)
    quote_masks, in_quotes = [""], False
    for i, character in enumerate(text):
        in_quotes ^= i in quote_positions
        if character == "," and not in_quotes:
            quote_masks.append("")
        else:
            quote_masks[-1] += "q" if i in quote_positions else "."
    return all(
        mask[0] == mask[-1] == "q" and "q" not in mask[1:-1].replace("qq", "")
        for mask in quote_masks
        if "q" in mask
    )


def recover_records_reference(lines):
    """Recover one file's records as (index, n_lines, is_stray, was_swallowed, text) tuples."""
    unbalanced_indices = [
        i for i, line in enumerate(lines) if len(find_unescaped_quotes(line)) % 2
    ]
    recovered, start = [], 0
    while start < len(lines):
        end = (
            next((i for i in unbalanced_indices if i > start), start)
            if start in unbalanced_indices
            else start
        )
        if end > start and not is_well_quoted("\n".join(lines[start : end + 1])):
            end = start
        if lines[start]:
            is_stray = start in unbalanced_indices and end == start
            was_swallowed = sum(i < start for i in unbalanced_indices) % 2 == 1
            text = "\n".join(lines[start : end + 1])
            recovered.append((start, end + 1 - start, is_stray, was_swallowed, text))
        start = end + 1
    return recovered
