"""Small reference computations shared by the tests."""


def components(nodes, linked):
    """Smallest node reachable from each node, by trying every pair."""
    nodes, label = sorted(nodes), {}
    for start in nodes:
        if start in label:
            continue
        label[start], todo = start, [start]
        while todo:
            x = todo.pop()
            for y in nodes:
                if y not in label and linked(x, y):
                    label[y] = start
                    todo.append(y)
    return label
