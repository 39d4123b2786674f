"""Outputs: labelled text, key-value hashes, search documents, keyed database
tables and topics. Each sink is a payload step (a DataFrame that decides what
is written) plus a transport that writes one partition at a time. Transports
to external systems take a client factory, so a deployment supplies its own
connection and tests supply a stand-in."""
