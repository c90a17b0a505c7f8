import decimal


def _plain(v):
    if isinstance(v, (float, decimal.Decimal)):
        return round(float(v), 6)
    return v


def canonical(rows):
    """Rows as sorted tuples with numbers compared as rounded floats."""
    return sorted(
        (tuple(_plain(v) for v in r) for r in rows),
        key=lambda r: tuple((v is None, str(v)) for v in r),
    )


def rows_of(df):
    return [tuple(r) for r in df.collect()]
