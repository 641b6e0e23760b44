"""The cheapest way to carry goods from places with a surplus to places in need."""

from __future__ import annotations

import numpy as np


def cheapest_moves(surplus: np.ndarray, need: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """How much each sender gives each receiver so that as much as possible moves at the least total cost.

    ``cost[i, j]`` is what one unit costs from sender ``i`` to receiver ``j``, never below zero.  All that can move
    does: the lesser of both totals.  The result is exact.  Senders are served in turn; each unit takes the
    cheapest path, which may send goods placed earlier elsewhere.  Prices on both sides keep every later
    search free of negative costs.
    """
    senders, receivers = cost.shape
    spare = int(surplus.sum() - need.sum())
    # Whatever cannot move goes to, or comes from, a place that costs nothing, so both sides add up.
    if spare > 0:
        need, cost = np.append(need, spare), np.hstack([cost, np.zeros((senders, 1))])
    elif spare < 0:
        surplus, cost = np.append(surplus, -spare), np.vstack([cost, np.zeros((1, receivers))])
    moves = np.zeros(cost.shape, dtype=np.int64)
    room = need.astype(np.int64)
    price_out, price_in = np.zeros(len(surplus)), np.zeros(len(need))
    for sender, left in enumerate(surplus.astype(np.int64)):
        while left > 0:
            receiver, via_sender, via_receiver = _cheapest_path(sender, cost, moves, room, price_out, price_in)
            path, at = [], receiver
            while True:
                giver = via_sender[at]
                path.append((giver, at))
                if giver == sender:
                    break
                at = via_receiver[giver]
            # Every giver on the way takes back from one receiver what it now gives to another.
            returned = [(giver, via_receiver[giver]) for giver, _ in path[:-1]]
            amount = min([left, room[receiver], *(moves[pair] for pair in returned)])
            for pair in path:
                moves[pair] += amount
            for pair in returned:
                moves[pair] -= amount
            room[receiver] -= amount
            left -= amount
    return moves[:senders, :receivers]


def _cheapest_path(sender, cost, moves, room, price_out, price_in):
    """The receiver with room that is cheapest to reach, and the way to it; adjusts the prices."""
    senders, receivers = cost.shape
    reached = np.full(receivers, np.inf)
    open_receivers = np.ones(receivers, dtype=bool)
    via_sender, via_receiver = np.full(receivers, -1), np.full(senders, -1)
    sender_at = np.full(senders, np.inf)
    sender_at[sender] = 0.0
    fresh = [sender]
    while True:
        for giver in fresh:
            through = sender_at[giver] + cost[giver] - price_out[giver] - price_in
            better = open_receivers & (through < reached)
            reached[better], via_sender[better] = through[better], giver
        nearest = int(np.argmin(np.where(open_receivers, reached, np.inf)))
        far = reached[nearest]
        if room[nearest] > 0:
            break
        open_receivers[nearest] = False
        fresh = np.flatnonzero((moves[:, nearest] > 0) & np.isinf(sender_at))
        sender_at[fresh], via_receiver[fresh] = far, nearest
    seen = np.isfinite(sender_at)
    price_out[seen] += far - sender_at[seen]
    price_in[~open_receivers] -= far - reached[~open_receivers]
    return nearest, via_sender, via_receiver
