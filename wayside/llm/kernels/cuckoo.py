"""A cuckoo filter (Fan, Andersen, Kaminsky and Mitzenmacher, 2014) that stores each key alongside its fingerprint."""

from array import array

KEY_BYTES = 32
SLOTS_PER_BUCKET = 4
MAX_KICKS = 128


class CuckooFilter:
    """A set of 32-byte digests.

    A key's 16-bit fingerprint is stored in one of two four-slot buckets, and 0 marks an empty slot. Lookups
    compare fingerprints and read a stored key only on a match, so there are no false positives and deleting a
    key can never remove another. When an insertion finds no empty slot, the table is doubled and rehashed.
    """

    def __init__(self, n_buckets: int = 16):
        self._clear(n_buckets)

    @classmethod
    def from_bytes(cls, fingerprints: bytes, keys: bytes) -> "CuckooFilter":
        restored = cls()
        restored.fingerprints = array("H", fingerprints)
        key_iter = (
            keys[start : start + KEY_BYTES] for start in range(0, len(keys), KEY_BYTES)
        )
        restored.keys = [
            next(key_iter) if fingerprint else b""
            for fingerprint in restored.fingerprints
        ]
        return restored

    def to_bytes(self) -> tuple[bytes, bytes]:
        """Serialise the fingerprints of all slots and the keys of the occupied slots."""
        return self.fingerprints.tobytes(), b"".join(self.keys)

    def contains(self, key: bytes) -> bool:
        return self._slot_of(key) is not None

    def insert(self, key: bytes) -> bool:
        """Add a key and return whether it was already present."""
        found = self.contains(key)
        if not found:
            self._add(key)
        return found

    def delete(self, key: bytes) -> bool:
        """Remove a key and return whether it was present."""
        slot = self._slot_of(key)
        if slot is not None:
            self.fingerprints[slot], self.keys[slot] = 0, b""
        return slot is not None

    def _clear(self, n_buckets: int) -> None:
        self.fingerprints, self.keys = array(
            "H", bytes(2 * SLOTS_PER_BUCKET * n_buckets)
        ), [b""] * (SLOTS_PER_BUCKET * n_buckets)

    def _address(self, key: bytes) -> tuple[int, int]:
        """Return the key's fingerprint and the index of the first slot in its primary bucket."""
        return int.from_bytes(key[:2]) or 1, int.from_bytes(
            key[2:8]
        ) * SLOTS_PER_BUCKET % len(self.keys)

    def _other(self, bucket: int, fingerprint: int) -> int:
        return bucket ^ (fingerprint * 0x5BD1E995 >> 8) * SLOTS_PER_BUCKET % len(
            self.keys
        )

    def _slot_of(self, key: bytes) -> int | None:
        fingerprint, primary_bucket = self._address(key)
        for bucket in (primary_bucket, self._other(primary_bucket, fingerprint)):
            if (
                fingerprint in self.fingerprints[bucket : bucket + SLOTS_PER_BUCKET]
                and key in self.keys[bucket : bucket + SLOTS_PER_BUCKET]
            ):
                return self.keys.index(key, bucket)
        return None

    def _add(self, key: bytes) -> None:
        fingerprint, bucket = self._address(key)
        for kick in range(MAX_KICKS):
            for candidate_bucket in (bucket, self._other(bucket, fingerprint)):
                if (
                    0
                    in self.fingerprints[
                        candidate_bucket : candidate_bucket + SLOTS_PER_BUCKET
                    ]
                ):
                    slot = self.fingerprints.index(0, candidate_bucket)
                    self.fingerprints[slot], self.keys[slot] = fingerprint, key
                    return
            slot = bucket + (fingerprint + kick) % SLOTS_PER_BUCKET
            fingerprint, self.fingerprints[slot] = self.fingerprints[slot], fingerprint
            key, self.keys[slot] = self.keys[slot], key
            bucket = self._other(bucket, fingerprint)
        keys_to_rehash = [key, *filter(None, self.keys)]
        self._clear(2 * len(self.keys) // SLOTS_PER_BUCKET)
        for pending_key in keys_to_rehash:
            self._add(pending_key)
