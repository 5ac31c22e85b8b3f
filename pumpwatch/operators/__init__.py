"""DataFrame -> DataFrame operators over polls, joined records, state and messages."""
