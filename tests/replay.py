"""Reference implementations of the edit jobs that apply changes one at a time, like a database."""


def replay_contacts(rows, changes, operations=("insert", "update")):
    """Return the final rows with their last change id, and the rejection reasons by change id."""
    rows_by_key = {row[0]: (*row, None) for row in rows}
    rejections = {}
    for change_id, _, operation, *row in sorted(
        set(changes), key=lambda change: (change[1], change[0])
    ):
        key, owner_id, phone_number, contact_type = row
        if operation not in operations:
            continue
        if None in (key, owner_id, contact_type):
            rejections[change_id] = "null_value"
        elif len((phone_number or "").rstrip(" ")) > 10:
            rejections[change_id] = "too_wide"
        elif operation == "insert" and key in rows_by_key:
            rejections[change_id] = "repeated_key"
        elif operation == "insert" or key in rows_by_key:
            rows_by_key[key] = (*row, change_id)
    return list(rows_by_key.values()), rejections


def validate_answer_changes(changes, operation):
    """Return one operation's valid answer changes in order, and rejection reasons by change id."""
    valid_changes, rejections = [], {}
    for change in sorted(set(changes), key=lambda change: (change[1], change[0])):
        if change[2] != operation:
            continue
        if None in change[4 if operation == "insert" else 5 :]:
            rejections[change[0]] = "null_value"
        elif len(change[-1].rstrip(" ")) > 1000:
            rejections[change[0]] = "too_wide"
        else:
            valid_changes.append(change)
    return valid_changes, rejections


def replay_answer_updates(rows, changes):
    """Apply valid updates in order and return the final rows with their last change id."""
    rows_by_key = {row[0]: (*row, None) for row in rows}
    for change_id, _, _, key, _, *values in validate_answer_changes(changes, "update")[
        0
    ]:
        if key in rows_by_key:
            rows_by_key[key] = (*rows_by_key[key][:2], *values, change_id)
    return list(rows_by_key.values())
