(((
    -- The high and the low half of coef_a * shingle + coef_b, which do not overflow.
    ((((coef_a >> 32) * shingle + (coef_b >> 32) + (((coef_a & 4294967295) * shingle + (coef_b & 4294967295)) >> 32)
        + 2147483648) & 4294967295) - 2147483648) * 4294967296
    + (((coef_a & 4294967295) * shingle + (coef_b & 4294967295)) & 4294967295)
) % 4294967311 + 2147483648) & 4294967295) - 2147483648
