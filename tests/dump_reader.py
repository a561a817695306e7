"""A plain-Python reading of dump INSERT lines, used only to cross-check the Spark parser."""


def split_tuples(body: str):
    """Complete parenthesised tuples of a VALUES list, scanning quotes and escapes by hand."""
    out, i, n = [], 0, len(body)
    while i < n:
        if body[i] != "(":
            i += 1
            continue
        j, fields, cur, quoted, in_q, closed = i + 1, [], [], False, False, False
        while j < n:
            ch = body[j]
            if in_q:
                if ch == "\\" and j + 1 < n:
                    nxt = body[j + 1]
                    cur.append(nxt if nxt in "'\\" else ch + nxt)
                    j += 2
                    continue
                if ch == "'":
                    in_q = False
                else:
                    cur.append(ch)
            elif ch == "'":
                in_q, quoted = True, True
            elif ch == ",":
                fields.append((quoted, "".join(cur)))
                cur, quoted = [], False
            elif ch == ")":
                fields.append((quoted, "".join(cur)))
                closed = True
                break
            elif ch == "(":
                break
            else:
                cur.append(ch)
            j += 1
        if closed:
            out.append([None if (not q and v.strip() == "NULL") else (v if q else v.strip()) for q, v in fields])
            i = j + 1
        else:
            i = j if j > i else i + 1
    return out


def parse(lines, table: str, arity: int):
    """(accepted rows as (line_no, tuple_no, fields), number of quarantined tuples)."""
    prefix = f"INSERT INTO `{table}` VALUES "
    accepted, rejected = [], 0
    for line_no, text in sorted(lines):
        if not text.startswith(prefix):
            continue
        tuples = split_tuples(text[len(prefix):])
        complete = text.endswith(");")
        for k, fields in enumerate(tuples, start=1):
            if complete and len(fields) == arity:
                accepted.append((line_no, k, fields))
            else:
                rejected += 1
    return accepted, rejected
