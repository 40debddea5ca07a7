((xor(
    list_reduce(
        list_transform(regexp_extract_all(hex(encode(text)), '..'), lambda byte: ('0x' || byte)::BIGINT),
        lambda crc, byte: list_reduce(
            range(8), lambda state, bit: xor(state >> 1, (state & 1) * 3988292384), xor(crc, byte)
        ),
        4294967295::BIGINT
    ),
    4294967295
) + 2147483648) & 4294967295) - 2147483648
