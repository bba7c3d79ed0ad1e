FROM encounters
