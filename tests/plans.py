"""The physical plan of a DataFrame as text, as ``explain`` prints it."""

from __future__ import annotations

import contextlib
import io


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="extended")
    return out.getvalue()
