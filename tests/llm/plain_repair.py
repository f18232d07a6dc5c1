"""Reference conversation repair by backward dynamic programming, to check the streaming version."""

import hashlib
import re
from itertools import pairwise

# Valid transitions between role initials. Only the previous role determines what may follow.
ALLOWED_NEXT_ROLES = {"": "su", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}


def find_violations(rows):
    seen = set()
    for _, role, text in rows:
        non_whitespace = re.sub(r"[\x20\x09-\x0D]", "", text)
        if not non_whitespace or (role, text) in seen:
            yield "duplicate" if non_whitespace else "blank"
        else:
            yield None if non_whitespace[-1] in ".!?" else "truncated"
        seen.add((role, text))


def find_min_cost_repair(
    rows, relabel_cost=1, delete_cost=2, insert_cost=5, truncation_cost=5
):
    """Return the cost, edit script and repaired lines of the minimum-cost repair."""

    def relax_insertions(best):
        for _ in range(3):
            for prev_role, next_role in [
                (a, b)
                for a in ALLOWED_NEXT_ROLES
                for b in ALLOWED_NEXT_ROLES[a]
                if b in ROLES
            ]:
                candidate = prepend_edit(
                    best[next_role], insert_cost, "I", ROLES[next_role] + ":"
                )
                best[prev_role] = min(best[prev_role], candidate)
        return best

    def prepend_edit(suffix, cost, edit, *lines):
        return cost + suffix[0], edit + suffix[1], lines + suffix[2]

    best = relax_insertions(
        {
            prev_role: (0 if prev_role in ("", "a") else 10**9, "", ())
            for prev_role in ALLOWED_NEXT_ROLES
        }
    )
    for (_, role, text), violation in reversed(list(zip(rows, find_violations(rows)))):
        penalty, candidates = truncation_cost * (violation == "truncated"), {}
        for prev_role, next_roles in ALLOWED_NEXT_ROLES.items():
            candidates[prev_role] = [prepend_edit(best[prev_role], delete_cost, "D")]
            for next_role in next_roles * (violation not in ("blank", "duplicate")):
                if role[:1] == next_role:
                    candidates[prev_role].append(
                        prepend_edit(best[next_role], penalty, "K", f"{role}:{text}")
                    )
                if next_role in ROLES:
                    line = f"{ROLES[next_role]}:{text}"
                    candidates[prev_role].append(
                        prepend_edit(best[next_role], penalty + relabel_cost, "R", line)
                    )
        best = relax_insertions(
            {prev_role: min(repairs) for prev_role, repairs in candidates.items()}
        )
    return best[""]


def audit(rows, costs=()):
    """Compute the audit metrics for one conversation from its (turn, role, text) rows."""
    rows = [(turn, role or "", text or "") for turn, role, text in rows]
    rows.sort(key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    turns = {row[0] for row in rows} - {None}
    violations = list(find_violations(rows))
    n_missing_turns = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    n_invalid_transitions = sum(
        a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairwise(rows)
    )
    cost, edit_script, lines = find_min_cost_repair(rows, *costs)
    violation_counts = map(violations.count, ["blank", "duplicate", "truncated"])
    digest = hashlib.sha256("\n".join(lines).encode()).hexdigest()
    return (
        n_missing_turns,
        *violation_counts,
        n_invalid_transitions,
        cost,
        edit_script,
        digest,
    )
