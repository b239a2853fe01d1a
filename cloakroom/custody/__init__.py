"""Operations on a published release for the mapping's owner: trace, audit, extend and erase."""
